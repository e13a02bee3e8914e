"""Page extraction on made-up pages, and archives that are written and read back."""

import io
import zipfile

import pytest

from bankpulse.llm import web_archive
from bankpulse.llm.page_wrappers import extract_pages, main_text
from bankpulse.llm.web_archive import read_archives, stored_members, write_archives


def test_only_the_article_is_left():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad">Buy</div>
    <article><h1>Head &amp; line</h1><p><b>One <i>t</i>wo<br>three<p>Four&nbsp;  five</p><div class="cookie-notice">OK?</div>
    <form>Mail <input></form><ul><li>x<li>y</ul></article>
    <section id="comments"><article><p>First!</p></article></section><aside>More</aside><footer>&copy;</footer>"""
    assert main_text(html) == "Head & line One two three Four five x y"
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("plain < text") == "plain < text"
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_texts_that_a_host_repeats_are_template(table):
    page = lambda i: (f"<body><div><span>Your daily paper</span></div><div><p>story {i} begins</p><p>and goes on {i * 7}</p></div>"
                      "<div><p>All stories are ours</p></div></body>")
    rows = [(i, f"https://News.example.org/{i}", page(i), 1) for i in range(8)]
    rows += [(20, "https://other.example.org/", page(20), 1), (21, None, None, 1), (22, "x", "", 1), (0, "https://News.example.org/0", page(0), 1)]
    found = extract_pages(table(rows, "page_id long, url string, html string, host int")).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == 12
    assert all(text[i] == f"story {i} begins and goes on {i * 7}" for i in range(8))
    assert text[20] == "Your daily paper story 20 begins and goes on 140 All stories are ours"
    assert text[21] == text[22] == "" and all(r.n_chars == len(r.text) for r in found)
    assert extract_pages(table([], "page_id long, url string, html string")).count() == 0


def test_template_counts_all_pages_of_a_host(table):
    page = lambda i: f"<div><p>Our paper</p></div><div><p>story {i}</p></div>" + ("<div><p>Sale this week</p></div>" if i < 30 else "")
    rows = [(i, f"http://big.example.org/{i}", page(i)) for i in range(200)]
    text = {r.page_id: r.text for r in extract_pages(table(rows, "page_id long, url string, html string")).collect()}
    assert all(text[i] == f"story {i}" + (" Sale this week" if i < 30 else "") for i in range(200))


def test_copies_of_an_article_are_no_template(table):
    page = lambda i: f"<div><p>Our paper</p></div><div><p>story {i}</p></div>"
    rows = [(i, f"http://copies.example.org/{i}", page(max(i, 6))) for i in range(12)]
    text = {r.page_id: r.text for r in extract_pages(table(rows, "page_id long, url string, html string")).collect()}
    assert text == {i: f"story {max(i, 6)}" for i in range(12)}


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_zip_files(wide, monkeypatch):
    if wide:  # makes the writer use ZIP64 records for small files too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO(b"before")
    file.seek(0, 2)
    with zipfile.ZipFile(file, "a") as archive:
        archive.writestr("a.txt", b"stored PK\x05\x06 text")
        archive.writestr("é/b.txt", b"x" * 1000, zipfile.ZIP_DEFLATED)
        with archive.open("c.bin", "w", force_zip64=True) as member:
            member.write(b"more")
        archive.comment = b"a comment"
    members = stored_members(file)
    data = file.getvalue()
    assert {name: data[a:a + n] for name, (a, n) in members.items()} == {"a.txt": b"stored PK\x05\x06 text", "c.bin": b"more"}
    with pytest.raises(ValueError):
        stored_members(io.BytesIO(b"no archive"))


def test_archives_return_what_was_written(table, tmp_path):
    rows = [(5, "http://a/ b\n", "same é"), (3, "http://a/3", "same é"), (9, None, "same é"), (4, "u", None), (8, "u", ""), (7, "http://a/{id}?q={\"x\": 1} {", "own\r\n\r\ntext"),
            (3, "http://a/3", "same é"), (None, "u", "nobody"), (2 ** 60 + 1, "u", "x" * 300_000)]
    pages = table([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")
    found = read_archives(write_archives(pages, str(tmp_path))).collect()
    kinds = sorted(((r.page_id or -1, r.record_type, r.refers_to) for r in found), key=str)
    assert kinds == sorted([(5, "revisit", 3), (3, "response", None), (3, "response", None), (9, "revisit", 3), (4, "response", None),
                            (8, "revisit", 4), (7, "response", None), (-1, "response", None), (2 ** 60 + 1, "response", None)], key=str)
    texts = {i: (html or "").encode() for i, _, html in rows}
    for r in found:
        assert r.payload_bytes == len(texts[r.page_id]) and r.payload_digest == web_archive._base32_sha1(texts[r.page_id])
        assert r.payload is None or bytes(r.payload) == texts[r.page_id]
    assert read_archives(write_archives(pages, str(tmp_path), min_revisit_bytes=5)).where("page_id = 8").first().record_type == "response"
    assert read_archives(write_archives(pages.limit(0), str(tmp_path))).count() == 0
