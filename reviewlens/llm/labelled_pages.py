"""Labelled web pages from which the weights of main-text extraction are learned.

All pages are made up: a few by hand, and many by chance from the names that sites give to parts
of their pages. Each comes with the blocks of its main text.
"""

from random import Random

LABELLED_PAGES = [
    ("""<html><head><title>Rain in the hills</title><style>p{margin:0}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/maps">Maps</a></li></ul></nav>
<div class="ad">Buy two umbrellas and pay for one this week only.</div>
<article><h1>Rain in the hills</h1><p>It has rained in the hills for nine days, and the <b>river</b> is as high as
it was in spring.</p><p>Farmers moved their sheep to the upper meadows on Monday.</p><p>More rain is expected.</p></article>
<footer>&copy; Hill Gazette. All rights reserved. <a href="/imprint">Imprint</a></footer></body></html>""",
     ["Rain in the hills",
      "It has rained in the hills for nine days, and the river is as high as it was in spring.",
      "Farmers moved their sheep to the upper meadows on Monday.", "More rain is expected."]),
    ("""<html><body><header><a href="/">Kitchen Notes</a><form action="/find"><input name="q"><button>Find</button></form></header>
<div class="cookie-notice">We use cookies to make this page work. <button>Accept</button></div>
<div class="content"><h2>Bread without kneading</h2><p>Mix flour, water, salt and a little yeast in the evening.</p>
<ul><li>400 g of flour</li><li>300 g of water</li></ul><p>Leave the dough to rest until morning, then bake it in a
closed pot for forty minutes.</p></div>
<aside><h3>Most read</h3><ul><li><a href="/1">Five soups for cold days</a></li><li><a href="/2">Salads</a></li></ul></aside>
<section id="comments"><h3>Comments</h3><p>Mine came out flat, what did I do wrong?</p></section>
<footer><p>Written in a small kitchen.</p></footer></body></html>""",
     ["Bread without kneading", "Mix flour, water, salt and a little yeast in the evening.", "400 g of flour",
      "300 g of water",
      "Leave the dough to rest until morning, then bake it in a closed pot for forty minutes."]),
    ("""<html><body><div id="menu"><a href="/a">Start</a> <a href="/b">Team</a> <a href="/c">Contact</a></div>
<main><h1>The club buys a boat</h1><p>After two years of saving, the rowing club has bought a new boat for four.</p>
<div class="share">Share this page</div><blockquote>It is lighter than the old one, says the coach.</blockquote>
<p>The first race is in May.</p></main><div class="sidebar"><p>Training is on Tuesdays and on Fridays at six.</p></div>
<div class="footer">Rowing club, founded long ago</div></body></html>""",
     ["The club buys a boat", "After two years of saving, the rowing club has bought a new boat for four.",
      "It is lighter than the old one, says the coach.", "The first race is in May."]),
    ("""<html><body><div class="logo">Valley Post</div><div class="date">Monday, 3 May</div>
<nav><ul><li><a href="/">Home</a></li><li><a href="/town">Town</a></li><li><a href="/sport">Sport</a></li></ul></nav>
<article><h1>Old bridge opens again</h1><p>The bridge over the mill stream is open again after a year of repairs.</p>
<div class="ad"><p>New boots for old: bring your worn pair to our shop by the market and pay half the price for the next.</p></div>
<p>Masons replaced every third stone, and the <a href="/town/mill">mill</a> lent them its crane.</p>
<p>Carts may cross from Friday on.</p></article>
<footer><ul><li><a href="/imprint">Imprint</a></li><li><a href="/privacy">Privacy</a></li></ul></footer>
<div class="credits">Printed in town</div><div class="top"><a href="#top">Back to top</a></div></body></html>""",
     ["Old bridge opens again", "The bridge over the mill stream is open again after a year of repairs.",
      "Masons replaced every third stone, and the mill lent them its crane.", "Carts may cross from Friday on."]),
]

# Words in the names of parts that are not the main text.
BESIDE_TEXT = """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
consent gdpr notice alert notification popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs
footer masthead topbar toolbar comment comments disqus replies reply discussion respond share sharing social related
recommended recommendations newsletter subscribe subscription signup login search pagination pager widget skip
complementary contentinfo logo brand tagline credits copyright imprint""".split()
# Words in the names of parts that hold the main text, and words that tell nothing.
TEXT = "content article post entry story body text main lead intro page news recipe review blog document hentry prose".split()
NEUTRAL = "wrapper wrap container inner outer box block section area row col unit item list left right top bottom primary secondary".split()
LAYOUT = "has no with without hide".split()


def _sentence(pick: Random, least: int, most: int) -> str:
    return " ".join("".join(pick.choices("abcdefghilmnoprstuvw", k=pick.randint(2, 9))) for _ in range(pick.randint(least, most)))


def _heading(pick: Random) -> str:
    tag = pick.choice(("h2", "h3", "h4"))
    return f"<{tag}>{_sentence(pick, 1, 3)}</{tag}>"


def _beside(pick: Random) -> str:
    """A part that is not the main text: a list of links, a short notice or somebody's comment."""
    words = [pick.choice(BESIDE_TEXT)] + pick.choices(NEUTRAL + TEXT, k=pick.randint(0, 1))
    pick.shuffle(words)
    links = "".join(f'<li><a href="/{i}">{_sentence(pick, 1, 5)}</a></li>' for i in range(pick.randint(2, 6)))
    inside = pick.choice((f"<ul>{links}</ul>", f"<p>{_sentence(pick, 3, 25)}</p>", f"{_heading(pick)}<ul>{links}</ul>",
                          f"{_sentence(pick, 2, 12)} <a href='/more'>{_sentence(pick, 1, 2)}</a>"))
    return f'<div {pick.choice(("class", "class", "id"))}="{"-".join(words)}">{inside}</div>'


def made_up_page(pick: Random) -> tuple[str, list[str]]:
    """A page with an article among other parts, and the blocks of the article."""
    main = [_sentence(pick, 2, 8)]
    parts = [f"<h1>{main[0]}</h1>"]
    for _ in range(pick.randint(2, 7)):
        kind = pick.choice(("p", "p", "p", "p", "h2", "h3", "h4", "li", "blockquote"))
        items = [_sentence(pick, *((1, 8) if kind in ("h2", "h3", "h4", "li") else (6, 60))) for _ in range(3 if kind == "li" else 1)]
        main += items
        text = "".join(f"<{kind}>{item}</{kind}>" for item in items)
        parts.append(f"<ul>{text}</ul>" if kind == "li" else text)
        if pick.random() < 0.2:
            parts.append(_beside(pick))
    name = "-".join([pick.choice(TEXT), *pick.choices(NEUTRAL, k=pick.randint(0, 1))])
    if pick.random() < 0.6:
        name += f" {pick.choice(LAYOUT)}-{pick.choice(BESIDE_TEXT)}"
    tag = pick.choice(("article", "main", "div", "div"))
    before = "".join(_beside(pick) for _ in range(pick.randint(1, 3)))
    before += f"<div class='date'>{_sentence(pick, 2, 4)}</div>" * pick.randint(0, 1)
    links = "".join(f'<li><a href="/{i}">{_sentence(pick, 2, 6)}</a></li>' for i in range(pick.randint(2, 6)))
    after = [_beside(pick) for _ in range(pick.randint(1, 3))]
    # Links to other pages, and a text without a name behind them.
    after += [f"{_heading(pick)}<ul>{links}</ul>" + f"<div><p>{_sentence(pick, 3, 12)}</p></div>" * pick.randint(0, 1)]
    return (f'<html><body><nav><a href="/">{_sentence(pick, 1, 2)}</a></nav>{before}<{tag} class="{name}">{"".join(parts)}</{tag}>'
            f'{"".join(after)}<footer>{_sentence(pick, 2, 9)}</footer></body></html>'), main


def labelled_pages(count: int = 1500, seed: int = 1) -> list[tuple[str, list[str]]]:
    """The pages written by hand, and ``count`` made up by chance."""
    pick = Random(seed)
    return LABELLED_PAGES + [made_up_page(pick) for _ in range(count)]
