"""Small labelled pages from which the page model learns.

Each page is put together from a main text in one of several kinds of markup and from the
parts that usually stand around it. The texts are invented; only their markup matters.
"""

from __future__ import annotations

# Markup with a place for each of its lines of text.
CONTENT = [
    ("<h1>{}</h1>", ["How a saddle should fit"]),
    ("<p>{}</p>", ["A saddle that fits spreads the rider's weight over the long muscles beside the spine, and never rests on the spine itself."]),
    ("<p>{}</p>", ["Check it every season."]),
    ("<h2>{}</h2>", ["What to look for"]),
    ("<ul><li>{}</li><li>{}</li></ul>", ["Two fingers of room at the withers", "Even contact from front to back, without bridging in the middle"]),
    ("<p>{}</p>", ["Horses change shape with age, food and work. Watch for white hairs, dry patches in the sweat and a horse that steps away."]),
    ("<blockquote><p>{}</p></blockquote>", ["No horse, no rider: fit comes first."]),
    ("<table><tr><td>{}</td><td>{}</td></tr></table>", ["Width of the tree", "30 cm"]),
    ("<ol><li><a>{}</a></li><li>{}</li><li>{}</li></ol>", ["Measure", "Compare", "Ride"]),
    ("<section><h3>{}</h3><div>{}</div></section>", ["A last word", "Ask a fitter when in doubt."]),
]
WRAPPERS = [
    ("", ""),
    ("<div>", "</div>"),
    ("<article>", "</article>"),
    ("<main>", "</main>"),
    ('<div class="content">', "</div>"),
    ('<div id="post-body" class="entry text">', "</div>"),
    ('<main role="main"><article class="post">', "</article></main>"),
    ('<div id="main"><section class="story article">', "</section></div>"),
    ('<div><div class="inner column">', "</div></div>"),
]
AROUND = [
    '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Shop</a></li><li><a href="/c">Stable news and tips</a></li></ul></nav>',
    '<header class="site-header"><a href="/">Horse and Rider</a><p>Gear for every stable since long ago</p></header>',
    '<div class="ad">New halters in all colours, today only, for riders with taste.</div>',
    '<div class="menu navigation"><a href="/x">Bridles</a> <a href="/y">Reins</a></div>',
    '<aside class="sidebar"><h3>Related</h3><ul><li><a href="/r">Ten tips for a calm horse at the farrier</a></li></ul><p>More from this author on riding and care in winter.</p></aside>',
    '<div class="cookie notice banner"><p>We use cookies to make this site work. By going on you agree to that.</p><button>Fine</button></div>',
    '<form class="search newsletter subscribe"><label>Your address</label><input name="q"><select><option>Daily</option></select><button>Send</button></form>',
    '<div class="breadcrumb">Home / Saddles</div>',
    '<div class="advert sponsored promo ads"><p>Our partner sells hay of the best kind. Order two bales and get a third.</p></div>',
    '<div class="share social"><a href="/s">Share</a></div>',
    '<div class="box"><a href="/1">Ten calm horses you have to see</a> <a href="/2">The best hay of the year, in pictures</a></div>',
    '<div class="sidebar widget"><h3>From the shop</h3><p>Our new winter rugs are warm, light and easy to wash, and they come in five sizes for every kind of horse.</p>'
    "<p>Order before Friday and we send them to any stable in the country without charge, with a brush on top.</p></div>",
    '<footer><p>Horse and Rider, all rights reserved.</p><a href="/i">Imprint</a></footer>',
    '<div id="footer" class="footer copyright">All prices with tax. Pictures may differ from the goods.</div>',
]
COMMENTS = [
    '<section class="comments" id="comments"><h2>Comments</h2><div class="comment"><p>My mare had just this trouble, and a new tree helped at once.</p></div><p>Same here.</p></section>',
    '<ol class="commentlist discussion"><li class="comment"><p>I do not agree. Pads can do a lot.</p></li><li class="comment">Thanks!</li></ol>',
    '<div id="comments" class="comments reader-comments"><p>How often do you check yours?</p><p>Twice a year.</p><ul><li>Me too</li></ul></div>',
    '<div class="comments"><p>We had the same trouble with an old gelding last spring, and in the end it was his teeth and not the saddle at all.</p>'
    "<p>Thank you for this. I will ask our fitter to look at the tree again before the season starts, just to be sure.</p></div>",
]


def labelled_pages() -> list[tuple[str, str]]:
    """(html, main text) of every kind of markup for the content, with changing parts around it or none."""
    pages = []
    for k, (begin, end) in enumerate(WRAPPERS * 4):
        parts = CONTENT[: 2 + (5 * k) % len(CONTENT)] + CONTENT[k % len(CONTENT) :]
        body = "".join(markup.format(*lines) for markup, lines in parts)
        before = "".join(AROUND[(k + j) % len(AROUND)] for j in range(0, 6, 2))
        after = "".join(AROUND[(k + j) % len(AROUND)] for j in range(1, 7, 2))
        comments = COMMENTS[k % len(COMMENTS)]
        inside, outside = (comments, "") if k // 3 % 2 else ("", comments)
        head = "<html><head><title>How a saddle should fit</title></head><body>"
        if k % 4 == 3:  # a page with nothing around its text
            before = after = inside = outside = ""
        pages.append((f"{head}{before}{begin}{body}{inside}{end}{outside}{after}</body></html>", "\n".join(line for _, lines in parts for line in lines)))
    return pages
