import base64
import hashlib
import html
import re

from pyspark.sql import functions as F

from touchcredit.llm import html_text, queries, warc


def article(page: str) -> str:
    inside = re.search(r"<article>(.*?)</article>", page, re.DOTALL)[1]
    spaced = re.sub(r"</?(?:p|h1|br)>", " ", inside)
    return " ".join(html.unescape(re.sub(r"</?b>", "", spaced)).split())


def test_article_of_every_page(spark, sf_mid):
    pages = {r["page_id"]: r["html"] for r in queries.read(spark, sf_mid, "pages").collect()}
    rows = queries.page_texts(spark, sf_mid).collect()
    assert {r["page_id"]: r["text"] for r in rows} == {i: article(page) for i, page in pages.items()}
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_other_layouts():
    weight = html_text.weights({})
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="menu"><a href=x>Home</a></div>
      <div id="cookie-box" class="notice cookie">We use cookies here</div><div class=post-content><h2>Big&nbsp;news</h2><p>One <i>t</i>wo &amp; three<br>four
      <aside>Side words go away</aside><ul><li>five<li>six</ul><!-- no --><script>var a="<p>x</p>";</script><p>seven &lt;eight&gt;</div>
      <section class="comments"><p>First! I disagree with all of it</p></section><form>Mail <input></form><footer>(c) 2020</footer>"""
    assert html_text.main_text(page, weight) == "Big news One two & three four five six seven <eight>"
    assert [html_text.main_text(p, weight) for p in (None, "", "<p>", "<!-- x", "<script>a")] == [""] * 5
    assert html_text.main_text("plain words only", weight) == "plain words only"
    assert html_text.main_text("<a '" * 20_000 + "x", weight)


def test_head_without_end_tag():
    weight = html_text.weights({})
    head = "<!DOCTYPE html><html><head><meta charset=utf-8><title>Not this</title><style>p {}</style><script>var a = 1</script><link rel=x href=y>"
    for body in ("<body><p>One two three</p></body></html>", "<p>One two three</p>", "<div><h1>One</h1>two three</div>", "\nOne two three"):
        assert html_text.main_text(head + body, weight) == html_text.main_text(f"{head}</head>{body}", weight) == "One two three"
    page = f"{head}<body><article><p>One two three</p></article>"
    assert html_text.count_words(page) == html_text.count_words(page.replace("<body>", "</head><body>"))


def expected(pages: dict) -> set:
    keeper = {}
    for i, page in pages.items():
        keeper[page or ""] = max(i, keeper.get(page or "", i))
    rows = set()
    for i, page in pages.items():
        data, first = (page or "").encode(), keeper[page or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        rows.add((i, len(data), digest, "response" if first == i else "revisit", None if first == i else first))
    return rows


def test_archives_hold_every_page(spark, sf_mid):
    pages = {r["page_id"]: r["html"] for r in queries.read(spark, sf_mid, "pages").collect()}
    assert {tuple(r) for r in queries.archived_pages(spark, sf_mid).collect()} == expected(pages)


def test_pages_with_the_same_id_or_none_stay_apart(spark, tmp_path):
    rows = [(7, "a" * 50), (7, "a" * 50), (7, "b" * 70), (None, "c" * 40), (None, "d" * 60), (3, "a" * 50)]
    pages = spark.createDataFrame([(i, "u", p) for i, p in rows], "page_id bigint, url string, html string").coalesce(1)
    warc.write(pages, str(tmp_path / "w"), chunk_chars=16)
    sha1 = lambda p: base64.b32encode(hashlib.sha1(p.encode()).digest()).decode()
    right = [(i, len(p), sha1(p), *(("revisit", 7) if i == 3 else ("response", None))) for i, p in rows]
    assert sorted(map(tuple, warc.read_records(spark, str(tmp_path / "w")).collect()), key=str) == sorted(right, key=str)
    text = "\n".join(r["value"] for r in spark.read.text(str(tmp_path / "w")).collect())
    ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert len(ids) == len(set(ids)) == 4 + 4 + 5 + 3 + 4 + 1
    assert re.search(r"WARC-Refers-To: (\S+)", text)[1] in ids


def test_odd_payloads(spark, tmp_path):
    record = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = [None, "", "a", "a", record, record * 3 + "WARC/1.1\r\n", "WARC/1.1\r\n", "\r\n\r\nWARC/1.1", "é漢😀" * 40, "\n", "x" * 100, " lead and trail \r\n"]
    pages = spark.createDataFrame([(i, None, p, "x") for i, p in enumerate(payloads)], "page_id bigint, url string, html string, digest string")
    warc.write(pages.coalesce(2), str(tmp_path / "w"), chunk_chars=16)
    assert {tuple(r) for r in warc.read_records(spark, str(tmp_path / "w")).collect()} == expected(dict(enumerate(payloads)))
    chunks = warc.read_chunks(spark, str(tmp_path / "w")).where("record = 10")
    assert chunks.agg(F.max("chunk")).first()[0] == 7
    warc.write(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_records(spark, str(tmp_path / "none")).count() == 0


def words(seed: int, n: int) -> str:
    return " ".join(f"w{seed}x{i * 7 % 31}" for i in range(n))


def mixed_pages() -> list[tuple[str, str]]:
    """Made-up pages of several layouts, each with the text that belongs to it."""
    pages = []
    for i in range(12):
        title, one, two, side = words(i, 4), words(i + 100, 40), words(i + 200, 25), words(i + 300, 30)
        right = f"{title} {one} {two}"
        menu = f"<nav><ul><li>Home<li>{words(i + 400, 5)}</ul></nav>"
        pages += [
            (f"<html><body>{menu}<article><h1>{title}</h1><p>{one}</p><p>{two}</p></article><footer>{side}</footer></body></html>", right),
            (f"<html><body><div>{side}</div><article><h1>{title}</h1><p>{one}<p>{two}</article></body></html>", right),
            (f"<html><body>{side}<article><header><h1>{title}</h1></header><p>{one}<p class=advert>{side}<p>{two}</article></body></html>", right),
            (
                f"""<html><body class="single has-sidebar"><div class="content-sidebar-wrap">{menu}<main><h1>{title}</h1>{one}
                <div class="ad-slot">{words(i + 500, 9)}</div><p>{two}</main><div class=sidebar>{side}</div></div></body></html>""",
                right,
            ),
            (
                f"""<html><body><div class="entry-content"><h2>{title}</h2><ul><li>{one}<li class="comment">{side}<li>{two}</ul></div>
                <ol class="comment-list"><li><article class="comment-body">{side}</article></ol></body></html>""",
                right,
            ),
            (
                f"""<html><body><div class="teaser-box">{side}</div><article>{one}<div class="comments-area">{side} {side} {side}</div></article>
                <div class="related-posts"><article>{words(i + 600, 8)}</article></div></body></html>""",
                one,
            ),
            (f"<html><body><div class=sidebar-layout><p>{one}</p><p>{two}</p></div></body></html>", f"{one} {two}"),
        ]
    return pages


def test_layouts_learned_together(spark):
    pages = mixed_pages()
    rows = [(i, page, "x") for i, (page, _) in enumerate(pages)] + [(0, pages[0][0], "x"), (-1, None, "x"), (None, "", "x")]
    table = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    found = html_text.extract(table, html_text.learn(table)).collect()
    right = {i: text for i, (_, text) in enumerate(pages)} | {-1: "", None: ""}
    assert len(found) == len(rows)
    assert [(r["page_id"], r["text"]) for r in found if r["text"] != right[r["page_id"]]] == []
    assert html_text.extract(table.limit(0), html_text.learn(table.limit(0))).count() == 0


def test_one_page_with_words_before_its_article(spark, sf_small):
    pages = queries.read(spark, sf_small, "pages").select("page_id", "html")
    odd = spark.createDataFrame([(-1, f"<html><body>{words(1, 30)}<article>{words(2, 50)}</article></body></html>")], pages.schema)
    every = pages.union(odd)
    texts = {r["page_id"]: r["text"] for r in html_text.extract(every, html_text.learn(every)).collect()}
    assert texts == {r["page_id"]: article(r["html"]) for r in every.collect()}
