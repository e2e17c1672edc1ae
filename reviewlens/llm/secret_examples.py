"""Short files with marked secrets, from which the tagger of secrets learns.

All words, names and secrets are random and made up; no secret opens anything.
"""

from __future__ import annotations

from random import Random

KEYS = ("password passwd secret token api_key apikey access_key private_key client_secret auth_token passphrase "
        "credentials db_password signing_key webhook_secret session_key").split()
# Lines of files; {s} is a secret, {k} the name of one, {w} a word, {n} a number, {d} a short one, {v} a harmless value,
# {C} a capitalised word, {R} a repeated one.
WITH_SECRET = ('{k} = "{s}"', "{k}: {s}", "{k}={s}", "export {K}={s}", "Authorization: Bearer {s}", "the {k} is {s}",
               "my {k} for {w} is {s} .", "--{k} {s}", '"{k}": "{s}",', "{w}://{w}:{s}@{w}.example.com/{w}",
               "curl -H 'X-Auth: {s}' https://{w}.example.com", "{k} -> {s}", "<{k}>{s}</{k}>", "login {w} {k} {s}")
HARMLESS = ("{C} {w} {w} {w} {w}.", "{w}, {C} {w} {w} {C}!", "The {k} of the {w} {w} {w}.", "{R}", "{C}, {C} {w}. {C} {w}",
            "{C}{p}{p}{p} {w} {C}{p}{p} {C} | {w}", "{w} {C} {C} {C}, {n}", "{w}. {C} {w} {w} {C}. {C}", "{w} = {w}", "{w}: {v}",
            "{w}={n}", "def {w}({w}, {w}={n}):", "see https://{w}.example.com/{w}/{w}.html", "{w}.{w}@{w}.example.com",
            "{w} {n} {w} {v} {w}", "{n}.{n}.{n} {w}", "{k} {w} {w}", "call {n} {n} {n}", "/{w}/{w}/{w}.{w}", "{n} {w} | {w} | {n}",
            "{w}{p}{p}{p} {w} {w}{p}{p} {w}{p}", "{w}_{w}_{w} {W} {w}-{w}", "{k} = None", "if {k} and {w}: return {w}",
            "enter your {k} below and {w}", "{w} {w} {n}%, {w} {w}; {w}")
SYLLABLES = "an be co di el fa go hi is ju ka le mo né or pa qui ra st tü und ver wo ça ent ing ción über ße ly the th".split()
ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
             "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-")


def _word(pick: Random) -> str:
    return "".join(pick.choices(SYLLABLES, k=pick.randint(1, 5)))


def _secret(pick: Random) -> str:
    if pick.random() < 0.25:
        return _word(pick).capitalize() + pick.choice("!@#$%&*") * pick.randint(0, 1) + str(pick.randint(10, 99999))
    found = "".join(pick.choices(pick.choice(ALPHABETS), k=pick.choice((16, 20, 24, 32, 40, 48, 64))))
    return pick.choice(("", "", "", "key_", "sk-", "tok_")) + found


def _line(pick: Random, template: str) -> tuple[str, list[tuple[int, int]]]:
    text, spans = "", []
    for part in template.replace("{", "\0{").replace("}", "}\0").split("\0"):
        name = part[1:-1] if part.startswith("{") and part.endswith("}") else None
        key = pick.choice(KEYS)
        made = {"s": _secret, "w": _word, "W": lambda _: _word(pick).upper(), "C": lambda _: _word(pick).capitalize(),
                "R": lambda _: " ".join([_word(pick).capitalize()] * pick.randint(3, 12)), "k": lambda _: key, "K": lambda _: key.upper(),
                "n": lambda _: str(pick.randint(0, 10 ** pick.randint(1, 16))), "d": lambda _: str(pick.randint(1, 999)), "p": lambda _: pick.choice("#$%&*~"),
                "v": lambda _: pick.choice(("true", "None", "2023-07-04", "12:30", "UTF-8", "v2.10.3", "localhost:8080"))}
        value = made[name](pick) if name in made else part
        if name == "s":
            spans.append((len(text), len(text) + len(value)))
        text += value
    return text, spans


def examples(count: int, seed: int = 5) -> list[tuple[str, list[tuple[int, int]]]]:
    """``count`` short files with the character spans of their secrets."""
    pick, files = Random(seed), []
    for _ in range(count):
        text, spans = "", []
        for _ in range(pick.randint(1, 5)):
            line, found = _line(pick, pick.choice(WITH_SECRET if pick.random() < 0.3 else HARMLESS))
            spans += [(start + len(text), end + len(text)) for start, end in found]
            text += line + pick.choice("\n\n ")
        files.append((text, spans))
    return files
