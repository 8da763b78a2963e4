"""Web pages labelled by hand, from which the main-text model learns.

An element's ``data-part`` is ``page`` (a container of several parts), ``text`` (main
text) or ``other``; elements without one belong to the part of their parent. The pages
were made up to show common layouts and the class names that sites use for them.
"""

LABELLED_PAGES = [
    """<body data-part="page"><header data-part="other" class="site-header"><h1>Daily Post</h1><form class="search"><input>
    <button>Go</button></form></header><nav data-part="other"><ul><li><a>Home</a><li><a>News</a></ul></nav>
    <div data-part="other" class="ad"><p>Buy one now.</p></div><article data-part="text"><h1>Rain ahead</h1><p>It will rain.</p>
    <p>Take <a>a coat</a> along.</p><h2>Later</h2><p>Sun returns.</p></article>
    <footer data-part="other">&copy; Daily Post <a>Imprint</a></footer></body>""",
    """<body data-part="page"><div id="wrapper" data-part="page"><div id="header" data-part="other"><a>Start</a> <a>Blog</a></div>
    <div class="breadcrumb breadcrumbs" data-part="other"><a>Blog</a> / <a>2020</a></div><main data-part="page">
    <div class="post entry" data-part="text"><h1>A walk</h1><p>We left early.</p><ul><li>bread</li><li>water</li></ul>
    <blockquote><p>Go slowly.</p></blockquote><pre>map 12</pre></div>
    <div class="share social" data-part="other"><a>Share</a></div><div id="comments" class="comments" data-part="other"><h3>2 comments</h3>
    <article class="comment"><p>Nice walk!</p></article><div class="comment reply"><p>Agreed.</p></div>
    <form class="comment-form respond"><label>Name</label><textarea></textarea></form></div></main>
    <aside class="sidebar" data-part="other"><h3>Recent</h3><ul><li><a>A hill</a><li><a>A lake</a></ul><p>About me.</p></aside></div>
    <div id="footer" class="footer" data-part="other"><p>All rights reserved.</p></div></body>""",
    """<body data-part="page"><div class="cookie cookies consent notice banner" data-part="other"><p>We use cookies.</p><button>OK</button></div>
    <div class="container" data-part="page"><div class="menu navbar navigation" data-part="other"><ul><li><a>Shop</a><li><a>Help</a></ul></div>
    <section class="content" data-part="text"><h2>How to sow</h2><p>Loosen the soil.</p><ol><li>Dig.</li><li>Sow.</li></ol>
    <table><tr><th>Plant</th><td>Depth</td></tr><tr><th>Pea</th><td>3 cm</td></tr></table>
    <figure><img><figcaption>A bed of peas.</figcaption></figure></section>
    <div class="related recommended" data-part="other"><h4>Read next</h4><ul><li><a>Watering</a></ul></div>
    <div class="newsletter subscribe signup" data-part="other"><p>Get our letter.</p><form><input><button>Send</button></form></div></div></body>""",
    """<body data-part="page"><div class="page" data-part="page"><div class="topbar toolbar login" data-part="other"><a>Log in</a></div>
    <div class="row" data-part="page"><div class="story article-body text" data-part="text"><h1>Vote held</h1>
    <div><p>The council met.</p><p>It voted twice.</p></div><div class="advertisement advert ads" data-part="other"><p>Cars from here.</p></div>
    <p>The vote was close.</p></div><div class="widget promo sponsored sponsor" data-part="other"><p>Our partner's offer.</p></div></div>
    <div class="copyright legal" data-part="other"><p>Terms apply.</p></div></div></body>""",
    """<body data-part="page"><nav class="menu" data-part="other"><a>One</a><a>Two</a></nav><main class="main-content" data-part="text">
    <h1>Notes</h1><p>First note.</p><section><h2>More</h2><p>Second note.</p><dl><dt>Term</dt><dd>Meaning.</dd></dl></section></main>
    <section class="comments discussion" data-part="other"><h2>Discussion</h2><ul><li><p>I disagree.</p></li></ul></section>
    <aside data-part="other"><p>Did you know?</p></aside><footer class="site-footer" data-part="other"><p>Contact us.</p></footer></body>""",
    """<body data-part="page"><p data-part="text">A plain page without layout.</p><p data-part="text">It has two paragraphs.</p>
    <p data-part="text">Then it goes on.</p><p data-part="text">And on.</p><hr><h2 data-part="text">End</h2>
    <div data-part="text">Some text in a division.</div><p data-part="text">Really the end.</p></body>""",
    """<body data-part="page"><div id="main" class="wrapper" data-part="page"><h1 data-part="text">Baking bread</h1>
    <p data-part="text">Mix flour and water.</p><div data-part="text"><p>Let it rest.</p><p>Fold it.</p><div><p>Twice.</p></div></div>
    <p data-part="text">Heat the oven.</p><ul data-part="text"><li>High heat first.</li><li>Then less.</li></ul>
    <p data-part="text">Let it cool.</p><p data-part="text">Eat.</p></div></body>""",
    """<body data-part="page"><div class="layout" data-part="page"><div class="blog body content" data-part="text"><div class="title headline">
    <h1>Night train</h1></div><div class="text prose"><p>The train left late.</p><p>We slept well.</p><p>Morning came.</p></div>
    <div class="section"><h3>Arrival</h3><p>The station was new.</p><p>We had breakfast.</p></div></div></div></body>""",
    """<body data-part="page"><header data-part="other"><p>City paper</p><nav><a>Sport</a></nav></header><div id="content" data-part="page">
    <div class="alert notice warning" data-part="other"><p>This site moves soon.</p></div><article class="post" data-part="text">
    <header><h1>Bridge opens</h1></header><p>The bridge is open.</p><p>Cars may cross.</p></article>
    <div class="pagination pager" data-part="other"><a>Older</a> <a>Newer</a></div><div class="tags" data-part="other"><a>city</a></div></div>
    <div class="popup modal overlay" data-part="other"><p>Wait! Join us.</p></div></body>""",
    """<body data-part="page"><div class="nav" data-part="other"><ul><li><a>Docs</a><li><a>Code</a></ul></div>
    <div class="ad" data-part="other">Cheap flights today.</div><article data-part="text"><h1>Release</h1><p>Version two is out.</p>
    <p>It is faster.</p></article><div class="comments" data-part="other"><div><p>Works for me.</p></div></div>
    <form data-part="other"><p>Tell us more.</p><select><option>Good</option></select></form>
    <footer data-part="other">Made here &middot; by us.</footer></body>""",
    """<body data-part="page"><article data-part="text"><header><h1>Harbour wall</h1></header><p>The wall is old.</p>
    <aside data-part="other"><p>More on harbours.</p></aside><p>It will be rebuilt.</p><div class="ad" data-part="other">Boats for hire.</div>
    <p>Work starts soon.</p><div class="newsletter" data-part="other"><p>Join our list.</p></div><form data-part="other"><p>Ask us.</p></form>
    <section class="comments" data-part="other"><p>At last.</p></section><footer data-part="other"><p>Filed under port.</p></footer></article></body>""",
    """<body data-part="page"><article class="story" data-part="text"><h1>Snow report</h1><nav data-part="other"><a>Top</a></nav>
    <p>Snow fell.</p><div class="notice" data-part="other">Read the rules.</div><div><p>Roads are closed.</p></div>
    <div class="share" data-part="other"><a>Share</a></div><p>More is due.</p><div class="related" data-part="other"><a>Ice</a></div>
    <div class="comments" data-part="other"><p>Brr.</p></div></article></body>""",
    """<body data-part="page">Loose text without any element.<hr>More of it.</body>""",
    """<body data-part="page"><nav data-part="other"><a>Home</a></nav><div class="post" data-part="text"><h2><a>Low tide</a></h2>
    <p>The tide was low.</p><p><a>A map of the bay</a></p><p>We walked far.</p><h3>References</h3><ol><li><a>Tide tables</a></li>
    <li><a>Harbour charts</a></li></ol></div><div class="sidebar" data-part="other"><ul><li><a>Older</a></li></ul></div></body>""",
    """<body data-part="page"><article data-part="text"><h1><a>Old mills</a></h1><p><a>Part one of three.</a></p><p>Mills ground corn.</p>
    <p>Few are left.</p><h2><a>Sources</a></h2><ul><li><a>Mill register</a></li><li><a>Town archive</a></li></ul></article>
    <footer data-part="other"><a>Imprint</a></footer></body>""",
    """<body data-part="page"><div class="post" data-part="text"><h2><a>First snow</a></h2><p>Snow fell at night.</p><p>It stayed.</p>
    <p>We made tea.</p></div></body>""",
    """<body data-part="page"><div class="site" data-part="page"><header class="site-header" data-part="other"><a>Log of a boat</a></header>
    <article class="post hentry" data-part="text"><header class="entry-header"><h1 class="entry-title">Leaving port</h1></header>
    <div class="entry-content"><p>We left at dawn.</p><p>The sea was calm.</p></div>
    <footer class="entry-footer" data-part="other"><a>Sailing</a></footer></article></div></body>""",
]
