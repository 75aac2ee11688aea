"""Training-data operators against brute-force versions on small rows made up for the tests."""

import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest

from pedalwork.llm import ann, decontamination, main_text, near_duplicates, packing, pseudonyms, quality, sharding, token_counts, url_templates

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sa", "pi", "do", "vu", "x")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edited copies and odd values."""
    rng = random.Random(5)
    found = [_text(rng, rng.randint(1, 120)) for _ in range(60)]
    for i in range(12):
        words = found[i].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "edited"
        found.append(" ".join(words))
    return [*found, None, "", " \n", "One", "one", found[3].upper(), "end <|endoftext|> x\n\n  y\t\n z", found[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "de", 1, "clash") for i, t in enumerate(texts)]
    rows += [(None, texts[0], "de", 1, "clash"), rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, component_id string")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    sets = [_shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(texts)) if root[i] == i]
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_families_are_linked_across_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 40)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_packing_is_lossless_and_tight(docs, texts, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, limit = Tokenizer.from_file(path), 64
    rows = packing.pack_documents(docs, path, limit).collect()
    whole = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id is not None:
            part = np.array(whole[r.doc_id][r.start : r.start + r.length], "<u4")
            assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
            assert r.length == limit or r.piece == 0
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= limit
    assert len(places) <= -(-sum(r.length for r in rows) // limit) + 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_packing_takes_very_long_white_space(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "a b" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, path).collect()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)


def test_best_two_fit_replaces_the_smallest():
    # Greedily 6 + 3 leaves a gap of 1; 2 + 2 in place of 3 fills it.
    assert sorted(map(len, packing.best_two_fit([6, 3, 2, 2], 10))) == [1, 3]


def test_token_counts_match_the_library(docs, texts, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path, limit=50).collect():
        if r.doc_id is not None:
            text = texts[r.doc_id] or ""
            n = len(library.encode(text, add_special_tokens=False))
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 50)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_shards_are_even_and_keep_equal_texts(docs, texts, no_docs):
    rows = sharding.shard_by_bytes(docs, shards=4).collect()
    assert len(rows) == len(texts) + 2
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 4) < 400
    assert len({r.shard for r in rows if r.text_crc32 == zlib.crc32(texts[0].encode())}) == 1
    assert sharding.shard_by_bytes(no_docs).count() == 0


def test_best_fit_enters_the_tightest_bin():
    assert sharding.best_fit_decreasing([7, 5, 3, 4], 10) == ([0, 1, 0, 1], 2)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(40, 8)), 8, axis=0) + 0.1 * rng.normal(size=(320, 8))
    points[1] = points[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [None] * 8, 0), (904, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in ann.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q, own in found.items():
        exact = sorted((float(np.sqrt(((points[i] - points[q]) ** 2).sum())), i) for i in range(320) if i != q)[:5]
        assert own == sorted(own) and len(own) == 5
        hits += len({i for _, i in own} & {i for _, i in exact})
    assert len(found) == 16 and hits >= 0.9 * 5 * 16
    assert ann.nearest_neighbours(table.limit(0), table).count() == 0


def test_benchmark_items_inside_documents(spark, texts):
    rng = random.Random(9)
    items = [_text(rng, n) for n in (9, 20, 60)] + [None, "", "One"]
    cut = items[1].split()
    inside = [f"{texts[0]} {items[0]} {texts[1]}", f"x {' '.join(cut[:18])} y", f"x {' '.join(cut[:12])} y", items[2].upper(), None]
    docs = spark.createDataFrame(list(enumerate(inside)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {
        (d, i) for d, t in enumerate(inside) for i, b in enumerate(items)
        if _shingles(b) and 100 * len(_shingles(b) & _shingles(t)) >= 75 * len(_shingles(b))
    }
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, bench).collect()} == expected == {(0, 0), (1, 1), (3, 2)}
    assert {r.doc_id for r in decontamination.without_items(docs, bench).collect()} == {2, 4}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up private values.
    text = "mail ann.07@mail.example.com card 4111 1111 1111 1111 on 2001-02-03 from 10.0.0.7 call +1 (555) 555-0199, v 4.0"
    docs = spark.createDataFrame([(1, text, 0), (2, "again 4111111111111111", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, n_chars long")
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "k").collect()}
    new = out[1].text
    for value in ("ann.07", "1111 1111", "2001-02-03", "10.0.0.7", "555-0199"):
        assert value not in new
    card = "".join(new.split("card ")[1].split(" on ")[0].split())
    assert pseudonyms.check_digit(card[:-1]) == card[-1] and out[2].text == f"again {card}"
    assert new.endswith(", v 4.0") and out[1].n_chars == len(new) and out[3].text is None and out[4].text == ""


def test_secrets_are_found_and_linked_in_any_case():
    # Made-up secrets.
    replace = pseudonyms.pseudonymizer(b"k")
    for text in ('token = "9233a8ec01bd77f4"', "password: horsebattery", "Api_Key=deadbeef"):
        (small, n), (large, m) = replace(text), replace(text.upper())
        assert n == m == 1 and text not in small and large == small.upper()


def test_card_numbers_beside_other_digits():
    # Made-up card and phone numbers.
    replace = pseudonyms.pseudonymizer(b"k")
    card = replace("4111111111111111")[0]
    spaced = " ".join(card[i : i + 4] for i in range(0, 16, 4))
    for text in ("{} 123", "{}-123", "{}-1234", "{} 12/27", "7 {}", "12-{}", "2024 {} 123", "{} 5 {}", "{} 12 {} 123"):
        for old, new in (("4111111111111111", card), ("4111 1111 1111 1111", spaced)):
            assert replace(text.replace("{}", old)) == (text.replace("{}", new), text.count("{}")), text
    assert replace("4111111111111112 123") == ("4111111111111112 123", 0)
    assert replace("99 555 123 4567 8")[0] == f"99 {replace('555 123 4567')[0]} 8"


def test_feistel_is_a_permutation():
    assert sorted(pseudonyms.permute(i, 101, b"k", "t") for i in range(101)) == list(range(101))


def test_main_text_without_the_frame(spark):
    frame = "<div>Site name</div><div>{}</div><p>Read more below</p>"
    pages = [
        (1, "http://a.com/x/1", "<nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four</article><div class=comments>Nice</div>"),
        (2, "http://b.com/x/1", frame.format("First story")),
        (3, "http://b.com/x/2", frame.format("Second story")),
        (4, None, None),
        (5, "none", "<script>var t='</p>'</script>"),
    ]
    table = spark.createDataFrame([(*p, 7) for p in pages], "page_id long, url string, html string, n_chars int")
    out = {r.page_id: r.text for r in main_text.main_texts(table.coalesce(1)).collect()}
    assert out[1] == "A & B\nOne two three\nFour" and out[4] == out[5] == ""
    assert "First story" in out[2] and "Second story" in out[3] and len(out) == 5


def test_article_text_that_only_looks_like_frame():
    html = (
        '<article><h2 id="search">Search</h2><p title="the hidden cost">Cost</p><div class="mt-2 hidden md:block">Wide</div>'
        "<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds</p>"
        '<p hidden>x</p><p aria-hidden="true">x</p><p style="display: none">x</p><div class="share">x</div></article>'
    )
    assert [b.text for b in main_text.blocks_of(html)] == ["Search", "Cost", "Wide", "So a=2 holds"]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p data-x=it's>one</p><p>two</p><p>it's three</p>", ["one", "two", "it's three"]),
        ('<p title="5" tall">hello</p>', ["hello"]),
        ('<p title="a > b" data-id="share">hello</p></>', ["hello"]),
        ("<!-->one<!-- <p>x</p> --!><p>two</ p></p>", ["one", "two"]),
    ],
)
def test_tags_are_read_as_browsers_do(html, texts):
    assert [b.text for b in main_text.blocks_of(html)] == texts


@pytest.mark.parametrize("part", ["<a ", "<a b='", "</script", "<div></x>", "<!-", "a= "])
def test_broken_pages_take_time_in_proportion(part):
    begun = time.process_time()
    main_text.blocks_of("<script></script><p " + part * 200_000 + '"')
    assert time.process_time() - begun < 10  # a page read twice per tag would take hours


def test_common_lines_are_a_longest_common_subsequence():
    assert [("a", "x", "b", "c", "d")[i] for i in main_text.common_lines(list("axbcd"), list("abycd"))] == list("abcd")


def test_rules_come_before_templates(spark):
    urls = ["http://WWW.example.com/en/1", "http://example.com/en/2", "http://a.com/", "http://b.net/es/1?x=/fr/", "http://b.org/en/3#t", "nothing", None]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = {r.page_id: (r.rule, r.verdict) for r in url_templates.judge_urls(table).collect()}
    assert out == {
        0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: ("com/", "allow"), 3: ("net/es/", "block"),
        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"),
    }


@pytest.mark.parametrize("n_sections", [3, 60])
def test_blocked_branches_do_not_judge_their_siblings(spark, n_sections):
    names = ["".join(p) for p in itertools.product("abcdefgh", repeat=2)][:n_sections]
    paths = [f"{part}/{i}" for part in ("es", "fr") for i in range(40)] + [f"{name}/1" for name in names]
    table = spark.createDataFrame([(i, f"http://b.net/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    out = {r.path: r.verdict for r in url_templates.judge_urls(table).collect()}
    assert out == {f"/{p}": "block" if p[:3] in ("es/", "fr/") else "allow" for p in paths}


def test_labelled_urls_judge_others_of_their_template(spark):
    names = ["".join(p) for p in itertools.product("abcdefgh", repeat=2)]
    # Made-up labels: what lies under /offers/ is blocked, news is allowed.
    examples = [(f"http://b.org/offers/{name}/{i}", 1) for i, name in enumerate(names[:30])]
    examples += [(f"http://b.org/news/{i}", 0) for i in range(30)]
    asked = ["http://b.org/offers/new/99", "http://b.org/news/99", "http://b.org/about", "http://c.org/offers/new/99", "http://b.org/offers/en/7"]
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id long, url string")
    labelled = spark.createDataFrame(examples, "url string, blocked int")
    out = {r.page_id: (r.rule, r.template, r.verdict) for r in url_templates.judge_urls(pages, labelled=labelled).collect()}
    assert out == {
        0: (None, "/offers/*/*", "block"), 1: (None, "/news/*", "allow"), 2: (None, "/about", "allow"),
        3: (None, "/offers/new/*", "allow"), 4: (None, "/offers/en/*", "allow"),
    }
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_places_vary_by_values_per_path(spark):
    names = ["".join(p) for p in itertools.product("abcdefgh", repeat=2)][:30]
    paths = [("a.org", f"/{name}/{i}") for name in names for i in range(10)] + [("b.org", f"/news/{name}") for name in names]
    table = spark.createDataFrame(paths, "host string, path string")
    out = {(r.host, r.template) for r in url_templates.path_templates(table).collect()}
    assert out == {("a.org", f"/{name}/*") for name in names} | {("b.org", "/news/*")}


def test_quality_scores_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        good = i % 3 > 0
        text = _text(rng, 30)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(good)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    sample, marks = quality.training_sample(docs, labels)
    assert len(sample) == sum(zlib.crc32(str(i).encode()) % 4 != 2 for i in range(300))
    out = {r.doc_id: r for r in quality.score_quality(docs, quality.train(sample, marks)).collect()}
    held = [i for i in range(300) if out[i].held_out]
    assert held and sum(out[i].predicted == rows[i][2] for i in held) >= 0.95 * len(held)
    assert 0 <= out[900].score <= 1 and out[900].score == out[901].score
