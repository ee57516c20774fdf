"""Web pages made up for training, in several layouts.  Lines that start with ``+`` are main text."""

PAGES = """
<!DOCTYPE html><html><head><title>On bread</title></head><body>
<header><a href="/">The Daily Loaf</a> <span>Baking since morning</span></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Recipes</a></li><li><a href="/c">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies to improve your visit. <a href="#">Agree</a></div>
<article>
+ <h1>On bread</h1>
+ <p>Good bread needs flour, water, salt and a great deal of time, and the last of these is what most bakers lack.</p>
+ <p>Wait.</p>
+ <p>When the dough has doubled, fold it twice and let it rest once more before it goes into the hot oven for an hour.</p>
<div class="advert">Buy our new oven now, half price this week only, while stocks last!</div>
+ <h2>Storing it</h2>
+ <ul><li>In a cloth</li><li>In a wooden box</li></ul>
+ <p>Never in the fridge, where it goes stale within a day or two.</p>
</article>
<aside><h3>Most read</h3><ul><li><a href="/x">Ten ways to slice an onion without a tear</a></li><li><a href="/y">Soup</a></li></ul></aside>
<section id="comments"><h3>2 comments</h3><article><p>I tried this yesterday and my whole family loved it, thank you so much for sharing!</p></article><p>Mine burnt.</p></section>
<footer><p>Copyright The Daily Loaf. All rights reserved by the bakers who wrote these lines.</p></footer></body></html>
====
<html><body><table><tr><td><a href="1.html">Index</a></td><td><a href="2.html">Next page</a></td><td><a href="3.html">Previous page</a></td></tr></table>
+ <h1>Notes from the harbour</h1>
+ <p>The boats came in late because of the fog, which had covered the bay since early morning and would not lift.</p>
+ <p>Nobody spoke much while the nets were hauled up, and the gulls, for once, kept their distance from the pier.</p>
+ <p>By noon it was over.</p>
+ <p>The catch was poor, so the crews mended their gear instead and talked about the weather of other years.</p>
<p><a href="1.html">Back to the index</a> | <a href="mail">Write to me</a></p>
<p>Last changed in May</p>
</body></html>
====
<html><body><div><div><a href="/">Start</a></div><div><a href="/news">News</a></div><div><a href="/sport">Sport</a></div><div><a href="/jobs">Jobs in your area</a></div></div>
<div>Free delivery today</div>
<div>
+ <h1>Council agrees on new bridge</h1>
+ <p>After nine hours of debate the council has agreed to build a second bridge over the river, to be opened in four years.</p>
+ <p>The plan had been rejected twice before, and its opponents said last night that they would go to court over the costs.</p>
+ <blockquote>We have waited long enough for this, and so has everyone who sits in traffic each morning.</blockquote>
+ <p>Work begins in spring.</p>
+ <p>The <a href="/report">full report of the committee</a> can be read in the town hall.</p>
+ <p>Until then the old bridge stays open to cars, but lorries will have to take the longer road through the valley.</p>
</div>
<div>Read next</div><div><a href="/n1">Mayor opens swimming pool after two years of repairs</a></div><div><a href="/n2">Storm warning for the coast</a></div>
<div><a href="/terms">Terms</a> <a href="/privacy">Privacy</a> <a href="/contact">Contact</a></div>
<div>Printed on recycled electrons</div></body></html>
====
<html><body class="has-sidebar"><div id="header"><p>A journal about trees</p></div><div id="menu"><a href="/oak">Oak</a> <a href="/elm">Elm</a> <a href="/ash">Ash</a></div>
<div id="content"><div class="post">
+ <h2>The elm in winter</h2>
+ <p>Seen from the road the elm is a fan of black lines, finer at each fork, until the eye loses them in the sky.</p>
+ <p>Its bark is deeply ridged.</p>
<div class="share">Share this page with your friends and followers</div>
<form><p>Enter your address to get each new post by mail, about once a month</p></form>
</div></div>
<div id="sidebar"><h3>About</h3><p>I am a retired forester who writes about the trees around my village and the people who plant them.</p></div>
<div id="footer">Written by hand</div></body></html>
====
<html><body><main>
+ <h1>How to tie a bowline</h1>
+ <p>Make a loop.</p>
+ <p>Pass the end up through it, behind the standing part and back down.</p>
+ <p>See also the <a href="/hitch">clove hitch</a> and the <a href="/bend">sheet bend</a>.</p>
+ <pre>up, around, down</pre>
</main><div role="banner">Knots for everyone</div><div class="newsletter">Get a new knot every week, straight to your inbox, free of charge and without spam</div>
<footer><a href="/imprint">Imprint</a></footer></body></html>
====
<html><body><p><a href="/">Museum</a> <a href="/visit">Visit</a> <a href="/shop">Shop</a></p>
+ <p>The clock was made for a merchant who wanted to know the hour in three cities at once, and it still runs to the minute.</p>
+ <p>Each dial has its own hand, driven by a single weight, and a small moon turns above them once in twenty-nine days.</p>
<p><a href="/c1">The next clock</a></p>
<p>Open daily</p></body></html>
====
<html><body><div class="notice">Our offices stay closed on Monday. Letters that reach us before then are answered in the order in which they came, so please be patient with us.</div>
<div class="sponsored">Tired of cold feet? These socks were knitted by people who live where winter lasts nine months, and they have kept their toes through every one of them.</div>
<article>
+ <h1>A short walk</h1>
+ <p>We left at six.</p>
+ <p>The path follows the stream for a mile and then climbs through beech woods to a meadow from which, on clear days, one can see both towers.</p>
</article>
<div class="related">Those who liked this walk also liked the long way round the lake, which takes a full day and is best begun before the sun is high.</div>
<div id="comments"><p>We did this last autumn with three children and a dog, and nobody complained until the very last hill, which is steeper than it looks from below.</p>
<p>The bridge is closed at the moment, so you have to wade through the stream, which was up to my knees after all the rain of the last few weeks.</p></div>
<footer><p>All walks are taken at your own risk. The authors have checked each path with care, but paths change, and so do the people who own the land.</p></footer></body></html>
====
<html><body><div><a href="/">Home</a></div><div><a href="/w">Weather</a></div>
+ <h1>Snow</h1>
+ <p>Snow fell on the hills last night for the first time this year, and by the morning two of the passes had been closed.</p>
+ <h2>Roads</h2>
+ <p>The main road is open, but drivers need chains from the second bridge on, and the police turn back those without.</p>
+ <h2>Trains</h2>
+ <p>All trains run, though most of them are late, and the night train to the coast will leave from another platform.</p>
<div><a href="/1">Why the first snow of the year always comes as a surprise to those who should know better</a></div>
<div><a href="/2">Five winters that nobody who lived through them will ever forget, told by people who did</a></div>
<div><a href="/3">Is it too late to plant tulips once the ground has frozen? Our gardener has tried it</a></div>
<div><a href="/4">More</a></div></body></html>
====
<html><body><div><a href="/">Library</a></div><div><a href="/hours">Hours</a></div>
+ <h1>Maps</h1>
+ <p>The map room holds nine thousand sheets, the oldest of them drawn on calfskin by a monk who had never left his valley.</p>
+ <p>Ask at the desk.</p>
+ <p>A <a href="/list">list of all maps</a> hangs by the door, and a newer one lies on the desk.</p>
+ <p>Visitors may copy any sheet by hand, and those printed in the last hundred years may also be photographed without a flash.</p>
<div><a href="/a">A reader has found a mistake in a map that hung in the hall for more than sixty years</a></div>
<div><a href="/b">What the colours on old sea charts mean, and why no two printers ever agreed on them</a></div>
<aside><p>The library is run by volunteers, who give two evenings a month and are always glad of help with the heavier books.</p></aside>
<div class="ad">These lamps light a page without waking anyone, and they last for a whole winter of long books before they need new cells.</div>
</body></html>
====
<html><body><nav><a href="/">Wiki</a></nav><article>
+ <h1>List of lighthouses</h1>
+ <ul><li><a href="/n">North Point</a></li><li><a href="/s">South Sands, built by the fishermen of the village with their own hands</a></li>
+ <li><a href="/g">Gull Rock</a></li><li><a href="/o">Old Harbour</a></li><li><a href="/t">Two Sisters</a> (ruin)</li></ul>
+ <h2>Sources</h2>
+ <p><a href="/p1">Pilot of the northern coast</a></p>
+ <p><a href="/p2">Lamps and lenses</a></p>
+ <p>Unknown</p>
</article></body></html>
====
<html><body><main>
+ <h1>Glossary</h1>
+ <dl><dt><a href="/warp">Warp</a></dt><dd>Threads that run the length of a cloth.</dd><dt><a href="/weft">Weft</a></dt><dd>Threads that cross them.</dd>
+ <dt><a href="/loom">Loom</a></dt><dd><a href="/frame">A frame</a></dd><dt><a href="/heddle">Heddle</a></dt><dd>See loom</dd></dl>
</main></body></html>
"""
