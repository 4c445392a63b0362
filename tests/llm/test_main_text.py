from commerce_spark.llm.main_text import extract_main_text, page_blocks


def test_article(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head><body>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div><header>Site</header>
      <article><header>By me</header><h1>One &amp; two</h1><p><b>First<br>line<p>Se<i>co</i>nd \n\t&eacute;&nbsp;&lt;b&gt;</p><!-- <p>no</p> -->
      <aside>More</aside><ul><li>x<li>y</ul><table><tr><td>1<td>2</table><form>Mail <input></form><div class="comments"><p>Great!</div>
      <p>First line</p></article><footer>&copy; me</footer>"""
    rows = [(1, "http://a.example/1", page, 0), (2, None, None, 0), (3, "x", "", 0), (4, "http://a.example/4", "just < text", 0), (None, "http://a.example/1", "<p>a<p>b", 0)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got == {1: "One & two\nFirst line\nSecond é <b>\nx\ny\n1 2\nFirst line", 2: "", 3: "", 4: "just < text", None: "a\nb"}


def test_site_without_article_elements(spark, prose):
    page = lambda i: f"<div class=top>Welcome to the shop</div><div class=body><p>{prose(i, 12)}</p></div><div class=end>All rights</div>"
    rows = [(i, f"https://shop.example/{i}", page(i)) for i in range(20)] + [(100 + i, "https://shop.example/same", page(3)) for i in range(200)]
    rows.append((500, "https://single.example/", page(500)))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got[7] == prose(7, 12) and got[150] == prose(3, 12) and got[500].startswith("Welcome")
    assert extract_main_text(frame.limit(0)).count() == 0


def test_layout_inside_articles(spark, prose):
    notice = "Read all of our stories for one coin a month"
    page = lambda i, text: f"<main><h1>{prose(i, 3)}</h1><h2>Story</h2><p>{text}</p><h2>Offer</h2><p>{notice}</p></main><p>{prose(i + 900, 9)}</p>"
    # The second host has versions of one article: what they share is no layout.
    version = lambda i: f"<article><h1>Same title</h1><p>{prose(1, 80)}</p><p>{prose(2, 80)} {i}</p></article>"
    rows = [(i, "https://news.example/", page(i, prose(i + 300, 30))) for i in range(20)] + [(100 + i, "https://copies.example/", version(i)) for i in range(20)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"{prose(i, 3)}\nStory\n{prose(i + 300, 30)}" for i in range(20))
    assert all(got[100 + i] == f"Same title\n{prose(1, 80)}\n{prose(2, 80)} {i}" for i in range(20))


def test_names_that_only_mention_a_role():
    texts = lambda page: [text for _, _, text in page_blocks(page)]
    for opening in ('<html class="has-menu">', '<article class="post category-search">', '<article class="search">', '<div class="content has-sidebar">',
                    '<main id="search">', '<form><main>', '<div class="no-header header-story">'):
        assert texts(f"{opening}<p>Story</p>") == ["Story"], opening
    for name in ("ad", "site-header", "x comment-list", "cookie-banner", "related-posts", "share_buttons", "ad-slot-3", "site-header__inner",
                 "user-comments", "reader-comments", "blog-comments", "fb-comments", "comment-respond", "gdpr-banner", "cookie-law", "adsbygoogle",
                 "outbrain", "topnav", "sidenav"):
        assert texts(f'<div class="{name}"><p>Other</p></div><p>Story</p>') == ["Story"], name


def test_head_without_an_end_tag():
    for start in ("<body>", "<body><p>", "<p>", "<b>", ""):
        page = f"<html><head><meta charset=utf-8><title>T</title><script>x</script>\n{start}Story"
        assert [text for _, _, text in page_blocks(page)] == ["Story"], start


def test_long_and_deep_pages():
    assert page_blocks("<p>" + "word " * 200_000) == [("/p.", False, ("word " * 200_000).strip())]
    deep = page_blocks("<div class=a>" * 300 + "<p>x</p><section><p>y</p></section>")
    assert [text for _, _, text in deep] == ["x", "y"] and deep[0][0] != deep[1][0]


def test_markup_stays_where_it_is_read(spark):
    frame = spark.createDataFrame([(1, "http://a.example/1", "<p>a")], "page_id long, url string, html string")
    joined = extract_main_text(frame)._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "branches" in joined and "html" not in joined
