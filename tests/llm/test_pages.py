"""Page, chat and vector operators on small rows made up for the tests, odd ones included."""

import base64
import hashlib

import pytest

from airshed.llm import chat, html_examples, html_tree, main_text, top_k, url_filter, warc
from airshed.llm.url_examples import URL_EXAMPLES


def test_archives_round_trip(spark, scratch_dir):
    html = ["<p>one</p>", "<p>one</p>", "<p>ünï</p>", None, "", "x" * 3_000_000, "<p>one</p>"]
    urls = ["http://a.example/", None, "http://b.example/a b\r\nc", "", "u", "v", "w"]
    pages = spark.createDataFrame([(i if i < 6 else None, u, h, "extra") for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert len(rows) == 7
    assert [rows[i].record_type for i in range(6)] == ["revisit", "response", "response", "revisit", "response", "response"]
    assert (rows[0].refers_to, rows[3].refers_to, rows[None].refers_to) == (1, 4, 1)
    for i in (1, 2, 4, 5):
        assert bytes(rows[i].payload) == (html[i] or "").encode()
    for i in range(6):
        payload = (html[i] or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_chat_escapes_control_strings_reversibly(spark):
    """Turns made of control strings and backslashes."""
    hostile = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user<|text|>", "\\<|end|>\\\\", "<|e\\nd|>", None]
    controls = chat.Template().controls()
    for text in hostile[:-1]:
        assert chat.unescape(chat.escape(text, controls)) == text and not controls.search(chat.escape(text, controls))
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant"] * 3, hostile))]
    rows += [(2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (None, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digest_formatted(chat.format_conversations(turns)).collect()}
    said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows[:5])
    learned = hostile[1] + hostile[3]
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[1].valid
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[2].n_turns == 2 and not got[2].valid and got[None].n_turns == 1


def test_top_k_equals_brute_force(spark):
    import numpy as np
    draw = np.random.default_rng(2)
    vectors = [(int(i), [float(x) for x in draw.normal(size=40)]) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(30)] + [(2000, None), (2001, [None] * 40), (2002, [float("nan")] * 40),
                                                                 (None, vectors[1][1]), (2003, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 50 = 0")
    how = top_k.Search(k=7, query_rows=5, candidate_rows=64)
    got = {tuple(r) for r in top_k.top_k(queries, table, how).collect()}
    usable = [(i, np.floor(1024 * np.float32(v).astype(float)).astype(int)) for i, v in vectors[:330]]
    want = set()
    for q, v in usable:
        if q % 50 == 0:
            best = sorted((-int(v @ w), i) for i, w in usable if i != q)[:7]
            want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert got == want


def test_url_rules_and_classifier(spark):
    urls = ["https://WWW.Example.com/en/1", "http://a.example.com/en/1", "http://x.com/?q", "http://x.com", "http://b.net/fr/",
            "http://best-casino.example.org/en/1", "http://library.example.org/en/1", "no scheme", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.train(spark.createDataFrame(URL_EXAMPLES, "url string, blocked int"))
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, model).orderBy("page_id").collect()]
    assert got[:3] == [("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                       ("a.example.com", "/en/1", "example.com/en/", "block"), ("x.com", "/", "com/", "allow")]
    assert got[3][2] is None and got[4][2:] == ("net/fr/", "block")
    assert [g[2:] for g in got[5:7]] == [(None, "block"), (None, "allow")] and got[7][:2] == got[8][:2] == ("", "")


def test_url_classifier_on_names_outside_its_table(spark):
    """Invented names around topics; none stands in the table of examples."""
    unwanted = ["mega-casinos", "pokerroom", "live-roulettes", "sexshops", "torrents-hub", "viagra-express", "pornstars", "gambling-tips"]
    wanted = ["pottery-class", "beekeeping", "oldbooks", "harbourmaster", "volcanoes", "knitting-circle", "sourdough", "marathon-results"]
    known = " ".join(url for url, _ in URL_EXAMPLES)
    assert not any(name in known for name in unwanted + wanted)
    pages = spark.createDataFrame([(i, f"https://{name}.example.org/en/7") for i, name in enumerate(unwanted + wanted)], "page_id long, url string")
    model = url_filter.train(spark.createDataFrame(URL_EXAMPLES, "url string, blocked int"))
    blocked = {r.page_id for r in url_filter.judge(pages, model).collect() if r.verdict == "block"}
    assert len(blocked & set(range(8))) >= 7 and len(blocked - set(range(8))) <= 1
    assert url_filter.judge(pages.limit(0), model).count() == 0


def test_alike_counts_siblings_of_one_tag_on_long_pages():
    nodes = html_tree.Tree("<h1>title</h1>" + "<p>line</p>" * 60).nodes
    place = html_tree.FEATURES.index("alike")
    assert [(x.tag, row[place]) for x, row in zip(nodes, html_tree.features(nodes))] == [("page", 1), ("h1", 1)] + [("p", 60)] * 60


def test_main_text_of_unseen_pages(spark):
    forest, wrong = main_text.train(spark), 0
    for html in html_examples.example_pages(200, seed=77):
        nodes = main_text.Tree(html).nodes
        want = "\n".join(x.text() for x in nodes if x.label and x.text())
        wrong += main_text._texts([html], forest) != [want]
    assert wrong <= 4
    page = ("<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n  two<p>three</article>"
            "<div class=ad>Buy now.</div><footer>&copy; us</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "page_id long, html string")
    texts = [r.text for r in main_text.extract(rows, forest).orderBy("page_id").collect()]
    assert texts[:3] == ["A & B\nOne two\nthree", "", ""]


@pytest.mark.parametrize("chance, want", [([0.9, 0.2, 0.9], [True, True, True]), ([0.9, 0.01, 0.6], [True, False, False])])
def test_decoding_never_keeps_a_node_under_a_dropped_one(chance, want):
    import numpy as np
    nodes = [main_text.Node("page", -1, 0), main_text.Node("div", 0, 1), main_text.Node("p", 1, 2)]
    assert main_text.decode(nodes, np.array(chance)) == want
