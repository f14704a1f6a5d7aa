"""A small labelled table for the main-text classifier.

The pages are invented for training.  Each block of text begins with its label:
``+`` for main text, ``-`` for anything else.
"""

EXAMPLE_PAGES = [
    """<html><body><header class="site-header"><a href="/">- The Daily Ferry</a><p>- News from the harbour</p></header>
    <nav><ul><li><a href="/a">- Home</a></li><li><a href="/b">- Boats</a></li><li><a href="/c">- Tides</a></li></ul></nav>
    <div class="ad">- Fresh rope at half the price this week only at the chandler on the quay, come and see.</div>
    <article><h1>+ Ferry returns</h1><p>+ Snow.</p><p>+ The old ferry returned to service on Monday after a long winter
    of repairs, and a small crowd met it at the pier with flags and a brass band.</p><p>+ It sails twice a day.</p>
    <p>+ Read the <a href="/t">timetable</a> before you travel, since Sunday sailings depend on the tide.</p>
    <ul><li><a href="/m">+ Morning</a></li><li><a href="/e">+ Evening</a></li></ul>
    <section class="comments"><p>- I was there and the band played for an hour, what a day for all of us who had waited since the autumn
    for a way to the mainland that does not need a helicopter.</p>
    <p>- Lovely</p></section></article>
    <aside class="sidebar"><p>- Most read this week in our harbour pages are the weather for sailors, the
    list of lost buoys and the recipe for smoked eel that a reader sent us from the far side of the bay.</p>
    <a href="/x">- Storm warning</a></aside>
    <footer><p>- Copyright of the publisher, all rights reserved, printed on the island.</p>- &copy; Ferry</footer>
    </body></html>""",
    """<html><body><div id="cookie-notice">- We use cookies to remember your settings, to count our visitors and to learn
    which recipes are read to the end. Do you agree to this use of your data by us and our partners?
    <button>- Agree</button></div><div class="menu"><a href="/1">- Recipes</a> <a href="/2">- Shop</a></div>
    <div class="content"><h2>+ Onion soup</h2><p>+ Slice the onions thinly and let them turn golden in butter over a low
    flame, which takes most of an hour and cannot be hurried.</p><p>+ Add stock and simmer for twenty minutes more, then
    season with salt, pepper and a little vinegar.</p></div>
    <form action="/s"><label>- Your address</label><p>- Sign up to receive a new recipe in your letter box each week.</p>
    </form><div class="related"><a href="/3">- Leek pie</a><a href="/4">- Bean stew</a></div>
    <div class="footer">- Terms of use and privacy statement of this kitchen</div></body></html>""",
    """<html><body><nav><a href="/a">- Start</a></nav><main><header><h1>+ Notes on clocks</h1></header><p>+ One.</p>
    <p>+ A pendulum keeps time because its swing lasts equally long whether it is wide or narrow, as long as the angle is
    small enough.</p><blockquote>+ Time is what the clock says.</blockquote><pre>+ period = 2 pi sqrt(l / g)</pre>
    <div class="advertisement"><p>- Buy a watch that never stops, with free delivery to your door until the end of the
    month and a strap of real leather for the first hundred buyers who order before Sunday.</p></div><p>+ Temperature changes its length.</p><ul><li><a href="/q">+ Quartz</a></li></ul>
    <ul class="related"><li><a href="/d">- Sundials of the old town and how to read them</a></li></ul><div id="comments"><h3>- Two replies</h3><p>- My clock is
    always late, does anybody know how to mend it without taking out the whole movement?</p></div></main>
    <footer>- Written by a clockmaker, hosted by a friend.</footer></body></html>""",
    """<html><body><p>+ This page has no frame at all, only a few lines of plain text that its author typed one evening
    and never changed afterwards.</p><p>+ It still is what a reader came for, and so it counts as the main text.</p>
    <p><a href="/n">- next</a> <a href="/p">- previous</a></p></body></html>""",
    """<html><body class="page no-sidebar"><div class="siteHeader"><a href="/">- Hill Farm</a></div><article><h1><a href="/w">+ Wool
    week opens</a></h1><p>+ Spinners from nine valleys meet at the farm on Friday, and each brings a fleece of her own flock to
    compare.</p><ul><li><a href="/1">+ Washing</a></li><li><a href="/2">+ Carding by hand</a></li><li><a href="/3">+
    Dyeing</a></li></ul><p>+ Bring boots.</p><div class="share-links"><a href="/s">-
    Share this with your friends</a></div></article>
    <div class="comment-list"><p>- We came last year with the whole family and will surely come again for the lambs, the
    soup and the songs around the fire in the evening.</p></div>
    <div id="siteFooter"><p>- Hill Farm, at the end of the road, is open on all days but Sunday, when only the sheep are at home and
    the dog looks after the gate.</p></div></body></html>""",
    """<html><body><div><a href="/">- Start</a> <a href="/n">- News</a> <a href="/c">- Contact</a></div><div><div>+ Bridge closed
    for repairs</div><div>+ From Monday on the old stone bridge will be closed to all traffic for about three weeks while masons
    renew the two middle arches.</div><div>+ Why now?</div><div>+ Low water in late summer lets the workers stand on the river
    bed, and the school holidays keep the roads quiet until the middle of the month.</div><div>+ The <a href="/f">ferry</a> runs
    every ten minutes instead, and takes bicycles and prams but no cars or horses.</div></div><div><a href="/1">- Mill to let</a>
    </div><div><a href="/2">- Market moved</a></div><div><a href="/3">- Choir looks for basses</a></div><div>- Town office</div>
    <div><a href="/i">- Imprint</a></div></body></html>""",
    """<html><body><table><tr><td><a href="/a">- Birds</a></td><td><a href="/b">- Trees</a></td><td><a href="/m">- Maps</a></td></tr>
    <tr><td>- Nature notes</td></tr><tr><td><a href="/l">- Log in</a></td></tr><tr><td>+ The wren</td></tr><tr><td>+ Few birds of
    its size are as loud as the wren, whose song carries over a whole garden and ends in a long rattle.</td></tr><tr><td>+ It nests
    in ivy, in sheds and even in the pockets of coats that were left hanging outside over the spring.</td></tr><tr><td>+ Length:
    ten centimetres</td></tr><tr><td>+ In hard winters dozens of them share one hollow to keep warm, although they otherwise drive
    each other away.</td></tr><tr><td><a href="/x">- Robin</a></td></tr><tr><td><a href="/y">- Dunnock</a></td></tr><tr><td>- Page
    four</td></tr><tr><td><a href="/z">- Top</a></td></tr></table></body></html>""",
    """<html><body><p><a href="/">- Home</a></p><p><a href="/g">- Guides</a></p><p>- Guides for makers</p><p><a href="/k">- Kits</a></p>
    <h1>+ Sharpening a plane</h1><p>+ Put the iron flat on the stone and rub its back until the last finger's width shines like a
    mirror from side to side.</p><h2>+ The edge</h2><p>+ Turn it over, raise it to the angle of the old bevel and draw it towards
    you with even pressure, some thirty times on each stone.</p><h2>+ The burr</h2><p>+ A thin wire of steel will curl over the
    edge, and a few strokes on leather take it off.</p><p>+ Done.</p><p>+ Test it on the end of a pine board, which a sharp iron
    cuts without crushing the soft rings of the wood.</p><p><a href="/o">- Oil stones in our shop</a></p><p><a href="/s">- Straps in
    our shop</a></p><p>- Prices with tax</p><p><a href="/t">- Terms</a></p></body></html>""",
    """<html><body><div><a href="/1">- Monday</a></div><div>- The valley paper</div><div><a href="/2">- Tuesday</a></div><h1><a
    href="/h">+ Snow cuts off three villages</a></h1><p>+ More than a metre of snow fell in one night on the upper valley, and the
    road to the pass will stay closed until the end of the week.</p><p>+ Helicopters brought bread, milk and medicine to the
    villages in the afternoon, when the clouds broke for two hours.</p><p>+ "We have seen worse"</p><p>+ The mayor of the highest
    village said that every cellar was full and that nobody needed to leave, since the wood would last until March.</p><h2><a
    href="/3">- Ski race put off</a></h2><h2><a href="/4">- Cheese prices rise</a></h2><h2><a href="/5">- New vet in the valley</a>
    </h2><p>- Weather: cold</p><p><a href="/6">- Letters</a></p><p>- Printed in the valley</p></body></html>""",
    """<html><body><div><span><a href="/">- Library</a></span></div><div><a href="/o">- Opening hours</a></div><div>- Search by title</div>
    <div><a href="/h">- Help</a></div><div>+ How the reading room came about</div><div>+ In the first years the books stood in the
    back of a bakery, and readers took their loaves home together with their novels.</div><div>+ When the baker retired, the town
    bought the house, kept the warm wall of the oven and put the armchairs in front of it.</div><div>+ 1931 to 1958</div><div>+
    Two librarians ran the room in those years, wrote every card by hand and read to the children on Saturdays.</div><div>+ The
    cards still exist.</div><div>+ You can leaf through them on the first floor, next to the <a href="/m">map of the town</a> that
    shows where the bakery stood.</div><div><a href="/e">- Events in May</a></div><div>- Closed on holidays</div><div><a
    href="/p">- Press</a></div><div><a href="/j">- Jobs</a></div></body></html>""",
]
