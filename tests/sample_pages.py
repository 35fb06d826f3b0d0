"""Synthetic HTML pages for the tests, most of them intentionally malformed."""

from tests.support import june

GOLDEN_PAGE = """
<div class="text"><h1>Port Alder</h1><h2>Examplia</h2></div>
<div class="tabs"><div class="ul">
  <h2 class="li"><a>Scores</a></h2><h2 class="li"><a>Digital Nomad Guide</a></h2>
  <h2 class="li"><a>Cost of Living</a></h2><h2 class="li"><a>Pros and Cons</a></h2>
  <h2 class="li"><a>Reviews</a></h2><h2 class="li"><a>Weather</a></h2>
  <h2 class="li"><a>Photos</a></h2><h2 class="li"><a>Near</a></h2>
  <h2 class="li"><a>Next</a></h2><h2 class="li"><a>Similar</a></h2><h2 class="li"><a>Chat</a></h2>
</div></div>
<div class="tab-scroller-container"><div class="tab-scroller">
  <div class="tab tab-ranking show"><table class="details">
    <tr><td class="key">⭐ Overall Score</td>
      <td class="value"><div><div class="filling" style="width:90%">4.5/5 (Rank #7)</div></div></td>
    </tr>
    <tr><td class="key">👮&#160;Safety</td>
      <td class="value"><div><div class="filling" style="width:75%">Good</div></div></td></tr>
    <tr><td class="key">🍲 Food safety</td>
      <td class="value"><div><div class="filling">Okay</div></div></td></tr>
  </table></div>
  <div class="tab tab-digital-nomad-guide"><table class="details">
    <tr><td class="key">🌍 Continent</td><td class="value"><a href="/europe">Europe</a></td></tr>
  </table></div>
  <div class="tab editable tab-cost-of-living double-width"><table class="details">
    <tr><td class="key">🏠 Rent</td><td class="value">$1,200 / month</td></tr>
  </table></div>
  <div class="tab tab-pros-cons">
    <div><p> Mild winters </p><p>Parks &amp; trails</p></div><div><p>Steep hills</p></div>
  </div>
  <div class="tab tab-reviews"><div class="review" itemprop="review">
    <meta itemprop="datePublished" content="2021-07-05"/>
    <div class="review-text">Quiet and cheap.</div>
  </div></div>
  <div class="tab tab-weather"><table class="climate">
    <tr><td></td><td>Jan</td><td>Feb</td></tr>
    <tr><td>Real</td><td><span class="metric">9°C</span><span>cold</span></td>
      <td><span class="metric">12°C</span><span>cool</span></td></tr>
    <tr><td>Rain</td><td><span>wet<br/>80mm</span></td><td><span>dry</span></td></tr>
    <tr><td>Remote workers</td><td><span>120</span></td><td><span>140</span></td></tr>
  </table></div>
  <div class="tab tab-photos">
    <img class="lazyload" data-src="/a.jpg"/><img class="lazyload" data-src="/a.jpg"/>
  </div>
  <div class="tab tab-near"><div class="details grid show">
    <li data-type="city"><div class="text"><h3><a>Birch&#160;Bay</a></h3></div></li></div></div>
  <div class="tab tab-next"><div class="details grid show">
    <li data-type="city"><div class="text"><h3><a>Birch Bay</a></h3></div></li></div></div>
  <div class="tab tab-similar"><div class="details grid show"></div></div>
  <div class="tab tab-coworking"><li class="space"><a href="/d?a&amp;b"> Desk </a><li class=space>
  </div>
</div></div>
"""

_EDITS = [
    ("<h1>Port Alder</h1>", ""),
    (
        "<h1>Port Alder</h1><h2>Examplia</h2>",
        "<H1> São <b>Bento</b><!-- old --></H1><h2></h2>",
    ),
    ('class="text"', 'class="texts"'),
    ("(Rank #7)", "(Rank #1) (Rank #22)\r(Rank #3)\n(Rank #4)"),
    ("(Rank #7)", "\n(Rank #7)"),
    ("(Rank #7)", "(Rank #2147483648)"),
    ('class="ul"', 'class="ol"'),
    ("tab-digital-nomad-guide", "tab-digital-nomad-guide wide"),
    ("<a>Scores</a>", "Scores"),
    ("<a>Pros and Cons</a>", "<a> PROS  and cons </a>"),
    ("<a>Pros and Cons</a>", "<a>ProsAndCons</a>"),
    ("<a>Cost of Living</a>", "<a>Cost&nbsp;of Living</a>"),
    ("🍲 Food safety", "🍲 Safety"),
    ("🍲 Food safety", "Air quality"),
    ("width:75%", "width: 85.5%"),
    ("width:75%", "width:85%;"),
    ("width:75%", "%.5%"),
    ('<div class="filling">', "<div>"),
    ('<td class="key">🌍 Continent</td>', ""),
    ('<td class="value">$1,200 / month</td>', ""),
    ("$1,200 / month", '<a name="x"></a><a href="/later"></a>'),
    ("<p>Steep hills</p>", "<div><p>Steep hills</p></div>"),
    ("<p>Steep hills</p>", "<p>&nbsp;Steep <i> hills</i><p>"),
    ('content="2021-07-05"', 'content="2021-02-30"'),
    (' content="2021-07-05"', ""),
    ("datePublished", "dateCreated"),
    ("Quiet and cheap.", " 1 < 2 &amp <b>very\nquiet "),
    ("<td>Feb</td>", ""),
    ("<td><span>140</span></td>", ""),
    ("<td>Remote workers</td>", "<td>Rain</td>"),
    ("<span>cold</span>", '<span class="unit">cold</span>'),
    ("<span>dry</span>", "<span></span>"),
    ("<span>dry</span>", "dry"),
    ("wet<br/>80mm", "<b>wet</b><br><i>80<b>mm"),
    ('<table class="climate">', '<table class="climate"></table><table>'),
    ("<tr><td>Rain</td>", "<tr></tr><tr><td>Rain</td>"),
    ('data-src="/a.jpg"/><img', "/><img"),
    ('data-src="/a.jpg"', "data-src='/a>b.jpg?x=1&amp;y=2'"),
    ("<a>Birch&#160;Bay</a>", "Birch Bay"),
    ("details grid show", "details grid"),
    ('class="tab tab-near"', "class='tab   tab-near'"),
]

_BODIES = [
    *((200, GOLDEN_PAGE.replace(old, new)) for old, new in _EDITS),
    *(
        (200, GOLDEN_PAGE[: GOLDEN_PAGE.index(marker)])
        for marker in ("Europe<", "$1,200", "cool", "140")
    ),
    *((status, GOLDEN_PAGE) for status in (200, 399, 400, None)),
    *((200, html) for html in (None, "", "<", "</div>" * 3)),
]

EDGE_CASE_PAGES = [
    {
        "page_id": page_id,
        "url": "https://cities.example/a",
        "html": html,
        "status_code": status,
        "fetched_at": june(15 + page_id / 10),
    }
    for page_id, (status, html) in enumerate(_BODIES)
]

_TILES = """\N{BYTE ORDER MARK}<script>'<li data-type="city" data-slug="s"><a href="/s">'</script>\r
<!-- <li data-type="city" data-slug="c"><a href="/c"></a></li> -->
<li data-type="city" data-slug="a"><a href="&nbsp;/a\n">A</a></li>
<li data-type=city data-slug='b{}'><a href=/b?x=1&amp;y=é/>B</a></li>
<li data-type="city" data-slug="x-{slüg_1}"><a href="/{slug}"></a></li>
<li data-type="city"><a href="/no-slug"></a></li>
<li data-type="city" data-slug="late"><a name="top"></a><a href="/late"></a></li>
<li data-type="city" data-slug><a href></a></li>
<li data-type="ad" data-slug="offer"><a href="/offer"></a></li>
<li data-type="city" data-slug="no-link"></li>"""

EDGE_CASE_LISTINGS = [
    {
        "listing_id": listing_id,
        "url": "https://cities.example/",
        "html": html,
        "fetched_at": june(15),
    }
    for listing_id, html in enumerate([_TILES * 2, None, "", "no tiles"], -1)
]
