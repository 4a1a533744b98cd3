"""Hand-written HTML pages and their expected main text, for layouts not in the sample dataset. All content is fictional."""

FIRST_PARAGRAPH = (
    "The town council voted on Tuesday to rebuild the old harbour wall, which two winter storms have left "
    "cracked from end to end. Work is to begin in May, and the engineers expect it to last until the autumn."
)
SECOND_PARAGRAPH = (
    "Fishing crews will moor at the northern jetty meanwhile. Several of them told the meeting that the jetty is too "
    "shallow at low tide, and the council promised to have it dredged before the first boat moves."
)
COMMENT = (
    "I have lived here for forty years, and I have heard this promise at least six times. Nothing will happen until "
    "the wall is lying in the water, and then they will tell us that nobody could have seen it coming, as always."
)
TITLE = "Harbour wall to be rebuilt"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">Local news</a><li><a href="/sport">Sport</a></ul>'
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"

PAGES = {
    "landmarks": (
        f"""<!DOCTYPE html><html><head><title>News</title><style>p {{}}</style></head><body class="has-sidebar">
        <div id="cookie-notice">We use cookies to improve this site. <button>Accept</button></div>
        <header><h1>The Coast Courier</h1><p>All the news from the bay, every day</p><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy a boat today.</div>
        <h2>What changes</h2><ul><li>A higher wall</li><li>New steps</li></ul><p>{SECOND_PARAGRAPH}</p>
        <footer>Filed under harbour</footer>
        <section id="comments"><h2>Comments</h2><article><p>{COMMENT}</p></article></section></article></main>
        <aside><h3>About us</h3><p>{COMMENT}</p></aside><footer><p>Copyright the Courier.</p></footer></body></html>""",
        f"{TITLE}\n{FIRST_PARAGRAPH}\nWhat changes\nA higher wall\nNew steps\n{SECOND_PARAGRAPH}",
    ),
    "class names": (
        f"""<div id="page"><div id="masthead">The Coast Courier</div><div class="mainMenu">{NAV_LINKS_HTML}</div>
        <div id="content"><div class="entry">{ARTICLE_HTML}</div><div class="related-posts"><h3>Read on</h3>{NAV_LINKS_HTML}</div>
        <ol class="comment-list"><li><div class="text"><p>{COMMENT}</p><p>{COMMENT}</p><p>{COMMENT}</p></div></li></ol>
        <form><p>Your address will not be published.</p><label>Name</label><input></form></div>
        <div class="widget-area"><p>Sign up, and never miss a story.</p></div>
        <div id="foot">All rights reserved.</div>""",
        ARTICLE_TEXT,
    ),
    "no hints": (
        f"""<body><div class="a1">{NAV_LINKS_HTML}</div><div class="a2"><div class="a3">{ARTICLE_HTML}</div>
        <div class="a4"><h4>Most read</h4>{NAV_LINKS_HTML}</div></div><div class="a5">Printed by the bay since 1921.</div>""",
        ARTICLE_TEXT,
    ),
    "layout table": (
        f"""<table><tr><td colspan=2><a href="/">Home</a> | <a href="/contact">Contact</a><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}
        <tr><td colspan=2>Printed by the bay since 1921.</table>""",
        ARTICLE_TEXT,
    ),
    "a form around the page": (
        f'<form id="page"><nav>{NAV_LINKS_HTML}</nav><div class="story">{ARTICLE_HTML}</div><div class="footer">Imprint</div></form>',
        ARTICLE_TEXT,
    ),
    "nothing but text": (
        f"{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "an article shorter than its advert": (
        f'<nav>{NAV_LINKS_HTML}</nav><div class="ad">{COMMENT}</div><article><p>Closed.</p></article><footer>Imprint</footer>',
        "Closed.",
    ),
    "tables, quotes and links": (
        f"""<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}<blockquote>At last.</blockquote><table><tr><th>Cost<td>9</table>
        <p>See <a href="/plan">the full plan of works</a>.</p><pre>depth =\n   3</pre><h3>Next</h3>
        <dl><dt>May<dd>Start</dl></article>""",
        f"{ARTICLE_TEXT}\nAt last.\nCost\n9\nSee the full plan of works.\ndepth = 3\nNext\nMay\nStart",
    ),
    "markup inside blocks": (
        """<ARTICLE><h1>Fish &amp; chips &#233;&#x41;&lt;b&gt;</h1><p title="a > b">un<b>bro</b><!-- <p>no --></i>ken
        \t words<script>let s = "</p>";</script><span hidden>un<span>seen</span> too</span> end<p>1 < 2<br>next""",
        "Fish & chips éA<b>\nunbroken words end\n1 < 2\nnext",
    ),
    "no article": (
        f"<nav>{NAV_LINKS_HTML}</nav><div class='ad'>Buy a boat today.</div><footer>Imprint</footer>",
        "",
    ),
    "roles": (
        f"""<div role="banner">The Coast Courier</div><div role="navigation">{NAV_LINKS_HTML}</div><div role="main">{ARTICLE_HTML}
        <div role="dialog"><p>Enjoying this? Create an account to read more.</p></div></div>
        <div role="complementary"><p>{COMMENT}</p></div><div role="contentinfo">Imprint</div>""",
        ARTICLE_TEXT,
    ),
    "inline adverts": (
        f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><ins class="ad"><span>Buy</span> a boat today.</ins>
        <p>{SECOND_PARAGRAPH}</p><span class="share"><span>Share</span> this story with a friend</span></article>""",
        ARTICLE_TEXT,
    ),
    "named words inside a sentence": (
        f"""<article>{ARTICLE_HTML}<p>Read the <span class="notice">public notice</span> before you object.</p>
        <pre>depth = 3 <span class="comment"># metres</span></pre></article>""",
        f"{ARTICLE_TEXT}\nRead the public notice before you object.\ndepth = 3 # metres",
    ),
    "custom elements": (
        f"""<site-header>The Coast Courier</site-header><cookie-banner>We use cookies.</cookie-banner>
        <article>{ARTICLE_HTML}<p>Voted <relative-time>two days ago</relative-time>.</p>
        <comment-thread><p>{COMMENT}</p></comment-thread></article><site-footer>Imprint</site-footer>""",
        f"{ARTICLE_TEXT}\nVoted two days ago.",
    ),
    "media fallbacks": (
        f"""<article>{ARTICLE_HTML}<video src="a.mp4">Your browser cannot play this video.</video>
        <audio>No audio.</audio><canvas>No chart.</canvas><object><p>Install the plug-in.</p></object></article>""",
        ARTICLE_TEXT,
    ),
    "an article whose classes name its topics": (
        f"""<nav>{NAV_LINKS_HTML}</nav><article class="post category-social tag-cookies has-comments"><h2>{TITLE}</h2>
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article><footer>Imprint</footer>""",
        ARTICLE_TEXT,
    ),
    "a wrapper named after its layout": (
        f"""<header>The Coast Courier</header><div class="row no-ads with-sidebar"><article><h2>{TITLE}</h2>
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article><aside>{COMMENT}</aside></div>""",
        ARTICLE_TEXT,
    ),
    "headings with anchors": (
        f"""<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}<h2 id="social-effects">Social effects</h2><p>{FIRST_PARAGRAPH}</p>
        <h2 id="the-search-for-funds">The search for funds</h2><p>{SECOND_PARAGRAPH}</p></article>""",
        f"{ARTICLE_TEXT}\nSocial effects\n{FIRST_PARAGRAPH}\nThe search for funds\n{SECOND_PARAGRAPH}",
    ),
    "a long thread after a short article": (
        f"""<main><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p></article><div id="comments"><h2>Nine replies</h2>
        {f"<article><p>{COMMENT}</p></article>" * 9}</div></main>""",
        f"{TITLE}\n{FIRST_PARAGRAPH}",
    ),
    "a sign-up form between paragraphs": (
        f"""<div class="topbar">{NAV_LINKS_HTML}</div><div class="story"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <form><h3>Stay informed</h3><p>One letter a week.</p><input></form><p>{SECOND_PARAGRAPH}</p></div>
        <div class="copyright">The Courier</div>""",
        ARTICLE_TEXT,
    ),
}
