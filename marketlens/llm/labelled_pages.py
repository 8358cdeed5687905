"""Page layouts with labels, made up to learn what the main text of a page looks like.

``M12`` stands for 12 words of the article, ``O3`` for 3 words of anything else."""

LAYOUTS = """
<nav><ul><li><a>O1</a></li><li><a>O1</a></li><li><a>O2</a></li></ul></nav><div class="ad">O9</div><article><h1>M8</h1><p>M60</p><p>M45</p></article><footer>O12</footer>

<nav><a>O1</a> <a>O2</a></nav><div class="ads">O9</div><article><h1></h1><p></p></article><footer>O30</footer>

<header><h1><a>O3</a></h1><p>O8</p></header><nav><ul><li><a>O1</a></li><li><a>O1</a></li></ul></nav><main><h1>M7</h1><p>M80 <a>M3</a> M20</p><ul><li>M9</li><li>M12</li></ul>
<p>M40</p></main><aside><h2>O2</h2><ul><li><a>O6</a></li><li><a>O7</a></li></ul></aside><footer><p>O15</p></footer>

<div id="page"><header id="masthead" class="site-header"><p class="site-title"><a>O3</a></p><p class="site-description">O6</p></header><div class="site-content"><article class="post">
<header class="entry-header"><h1 class="entry-title">M8</h1></header><div class="entry-content"><p>M70</p><h2>M4</h2><p>M90</p></div></article>
<section id="comments" class="comments-area"><h2 class="comments-title">O4</h2><ol class="comment-list"><li class="comment"><article class="comment-body"><p>O40</p></article></li></ol>
<form class="comment-form"><p>O9</p><label>O2</label></form></section></div><aside id="secondary" class="widget-area sidebar"><section class="widget"><h2>O2</h2><p>O20</p></section></aside>
<footer id="colophon" class="site-footer"><div class="site-info">O8</div></footer></div>

<table><tr><td class="menu"><a>O1</a><br><a>O2</a><br><a>O1</a></td><td class="main"><h2>M6</h2><p>M50</p><p>M60</p></td><td class="right banner">O20</td></tr></table><div class="copyright">O9</div>

<div class="top-bar">O6</div><div class="breadcrumbs"><a>O1</a> <a>O2</a> O5</div><div class="article-body"><h1>M9</h1><p>M30</p><div class="advertisement"><p>O12</p></div><p>M80</p><p>M70</p></div>
<div class="related"><h3>O2</h3><p>O25</p><p>O25</p></div><div class="newsletter"><form><p>O12</p></form></div><div class="comments"><div class="comment"><p>O35</p></div></div><div class="footer"><p>O20</p></div>

<div class="cookie-notice" role="dialog"><p>O25</p><button>O1</button></div><div class="navbar"><ul class="menu"><li><a>O1</a></li><li><a>O2</a></li></ul></div><div class="content"><h1>M5</h1><p>M45</p>
<blockquote><p>M20</p></blockquote><p>M30</p></div><div class="share social"><a>O1</a> <a>O1</a></div><div id="footer"><p>O18</p></div>

<h1>M6</h1><p>M70</p><p>M50 <a>M2</a></p><pre>M20</pre><table><tr><th>M1</th><td>M3</td></tr><tr><th>M1</th><td>M4</td></tr></table><p>M30</p><ul><li><a>O2</a></li><li><a>O2</a></li><li><a>O3</a></li></ul>

<div id="navigation"><ul><li><a>O2</a></li><li><a>O1</a></li></ul></div><div class="toc"><ul><li><a>O2</a></li><li><a>O3</a></li></ul></div><div class="document"><div class="body" role="main"><h1>M3</h1><p>M40</p>
<dl><dt>M1</dt><dd>M15</dd><dt>M2</dt><dd>M14</dd></dl><div class="section"><h2>M3</h2><p>M50</p></div></div></div><div class="sidebar"><h3>O2</h3><form class="search"><p>O2</p></form></div><div class="footer">O9</div>

<div class="alert" role="alert"><p>O18</p></div><header class="header"><div class="logo">O2</div><nav class="nav"><a>O1</a><a>O1</a></nav></header><section class="story"><h1><a>M7</a></h1><figure><figcaption>M12</figcaption></figure>
<p>M55</p><aside class="promo"><p>O15</p></aside><p>M65</p></section><section class="comments"><h3>O1</h3><p>O30</p><p>O22</p></section><footer><nav><a>O1</a><a>O2</a></nav><p>O10</p></footer>

<div class="banner">O10</div><div class="wrapper"><div class="left-column"><div class="menu"><p><a>O2</a></p><p><a>O2</a></p></div></div><div class="main-column"><div class="post"><h2 class="post-title"><a>M6</a></h2><div class="post-body">M60<br>M50</div></div>
<div id="disqus-thread" class="comments"><p>O40</p></div></div><div class="right-column"><div class="widget"><h3>O2</h3><p>O18</p></div><div class="sponsored"><p>O14</p></div></div></div><div class="legal">O25</div>

<div class="popup modal"><h2>O3</h2><p>O15</p><form><p>O3</p></form></div><div class="notice">O12</div><main class="page"><article class="text"><h1>M4</h1><h2>M8</h2><p>M35</p><ol><li><p>M20</p></li><li><p>M25</p></li></ol>
<form class="subscribe"><p>O9</p></form><p>M45</p></article><div class="pagination"><a>O1</a><a>O1</a></div><section class="reviews responses"><p>O30</p></section></main><footer class="bottom">O14</footer>

<div role="banner"><h1>O2</h1></div><div role="navigation"><a>O1</a><a>O1</a><a>O1</a></div><div role="main"><h2>M5</h2><p>M40</p><p>M40</p></div><div role="complementary"><p>O20</p></div><div role="contentinfo"><p>O12</p></div>

<div class="consent gdpr"><p>O30</p></div><article><header><h1>M5</h1><p>M9</p></header><section><h1>M5</h1><p>M30</p></section><section><h2>M3</h2><p>M30</p><ul><li><a>M3</a> M9</li><li><a>M2</a> M8</li></ul></section><footer>O8</footer></article><aside>O15</aside>

<div class="header"><h1>O2</h1><div class="menu"><a>O1</a> <a>O1</a></div></div><div class="content"><h3>M5</h3><p>M35</p><h3>M4</h3><p>M45</p><h4>M3</h4><ul><li>M7</li><li>M9</li></ul></div><div class="footer">O12</div>

<h2>M5</h2><h3>M4</h3><p>M40</p><h3>M4</h3><p>M50</p><ul><li>M8</li><li>M10</li></ul><p>M40</p><hr><p><a>O2</a> <a>O1</a> <a>O1</a></p>

<nav class="links"><a>O1</a><a>O1</a></nav><article class="article"><h1>M5</h1><h3>M6</h3><p>M40</p><div class="text"><p>M30</p></div></article><div class="related-posts"><h3>O3</h3><ul><li><a>O6</a><p>O20</p></li></ul></div>
<div class="author-comments"><h3>O3</h3><div class="reply"><p>O25</p></div></div>

<main class="content"><article class="post"><h1>M5</h1><p>M60</p><div class="ad">O5</div><p>M50</p><div class="ads">O6</div><p>M50</p><div class="advert">O6</div><p>M40</p><div class="sponsored">O6</div><p>M40</p>
<div class="promo">O6</div><p>M40</p><div class="banner">O6</div><p>M40</p><nav>O3 <a>O2</a></nav><p>M40</p><div class="menu">O3</div><p>M40</p><div class="share social">O3</div><p>M40</p></article></main>

<main class="content"><article class="post"><h1>M5</h1><p>M60</p><aside>O8</aside><p>M50</p><div class="sidebar">O8</div><p>M50</p><div class="widget">O8</div><p>M40</p><div class="related">O8</div><p>M40</p><div class="newsletter">O8</div><p>M40</p>
<div class="notice">O8</div><p>M40</p><div class="alert">O8</div><p>M40</p><div class="cookie">O8</div><p>M40</p><div class="popup">O8</div><p>M40</p><form>O5</form><p>M40</p><div class="comment">O8</div><p>M40</p><footer>O9</footer></article>
<div class="comments">O20</div></main>
""".strip().split("\n\n")
