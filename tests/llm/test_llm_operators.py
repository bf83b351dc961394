"""The operators on small tables that each test builds, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gasledger.llm import pieces
from gasledger.llm.components import connected_components
from gasledger.llm.embeddings import near_duplicate_vectors
from gasledger.llm.licenses import license_texts, scan_licenses
from gasledger.llm.lines import deduplicate_lines
from gasledger.llm.minhash import near_duplicates
from gasledger.llm.mixing import mix_sources, mixed_documents
from gasledger.llm.pages import extract_pages, main_text, parse
from gasledger.llm.quality import quality_rules
from gasledger.llm.secrets import coverage, find_candidates, scan_secrets, train_forest
from gasledger.llm.toxicity import Restorer, language_model, score_toxicity, train_toxicity

# Column names that the operators use inside, to show that they do not clash.
CLASHING = "id string, component string, node string, row string, key string"


def documents(spark, rows):
    """(doc_id, text, source) plus columns with clashing names."""
    given = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return given.select("*", *[F.lit("x").alias(c.split()[0]) for c in CLASHING.split(", ")])


def words(start: int, n: int) -> str:
    return " ".join(f"w{k}" for k in range(start, start + n))


LONG = words(0, 30_000)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(20, 60)]
    star = [(100, k) for k in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (21, 20)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 20 for k in range(20, 61)} | {k: 100 for k in range(100, 160)}


def test_near_duplicates_link_by_shared_shingles(spark):
    rows = [
        (5, words(0, 60), "a"), (3, words(0, 60).upper(), "a"), (9, words(2, 60), "b"), (4, words(500, 60), "b"),
        (11, "two words", None), (12, "two  WORDS", None), (13, "", "a"), (14, None, "a"), (None, words(900, 20), "a"),
        (15, LONG, "a"), (16, LONG + " end", "a"), (17, "  \n ", "a"), (4, words(500, 60), "b"),
    ]
    found = {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(documents(spark, rows)).collect()}
    assert found[3] == (56, 3, True) and found[5] == (56, 3, False) and found[9] == (56, 3, False)
    assert found[11] == (1, 11, True) and found[12] == (1, 11, False)
    assert found[13] == found[13][:1] + (13, True) == (0, 13, True) and found[14] == (0, 14, True) and found[17] == (0, 17, True)
    assert found[16][1:] == (15, False) and found[None][1:] == (None, True) and found[4] == (56, 4, True)


def test_a_large_group_of_near_copies_is_found_whole(spark):
    """Copies of one text with changes of their own, so that many pairs are just below the limit."""
    random = np.random.default_rng(5)
    base, texts = words(0, 200).split(), []
    for k in range(400):
        text = list(base)
        for at in random.integers(0, 200, 4):
            text[at] = f"x{k}_{at}"
        texts.append(" ".join(text))
    texts += [words(1000 * k, 60) for k in range(1, 50)]
    shingled = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(shingled):
        for j in range(i):
            if 100 * len(x & shingled[j]) >= 75 * len(x | shingled[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = {r["id"]: r["component_id"] for r in near_duplicates(documents(spark, [(k, t, "a") for k, t in enumerate(texts)])).collect()}
    right = sum(found[k] == find(k) for k in range(len(texts)))
    assert right >= 0.98 * len(texts)


def test_near_duplicate_vectors_match_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 24))
    vectors = np.vstack([base, base[:30] + 0.1 * random.normal(size=(30, 24)), np.tile(base[0], (300, 1)) * random.uniform(1, 3, (300, 1))])
    rows = [(k, [float(x) for x in v], k % 2 if k < 70 else 0) for k, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 24, 0), (903, [float("nan")] * 24, 0), (904, [1.0, None], 0), (905, rows[0][1], None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :]) & ~np.eye(len(rows), dtype=bool)
    by_id = {r["id"]: r for r in found}
    assert [by_id[k]["n_links"] for k in range(len(rows))] == linked.sum(1).tolist()
    assert all(by_id[r[0]]["n_links"] == 0 and by_id[r[0]]["kept"] for r in odd)
    assert by_id[71]["component_id"] == 0 and not by_id[71]["kept"]


def test_lines_equal_or_one_word_apart_go(spark):
    first = "alpha beta gamma delta epsilon zeta eta theta iota"
    rows = [
        (1, f"{first}\n\nshort line", "a"),
        (2, f"  {first}  \nalpha beta gamma CHANGED epsilon zeta eta theta iota\nown line", "a"),
        (3, "alpha beta gamma delta epsilon zeta eta theta iota kappa\nalpha gamma delta epsilon zeta eta theta iota", "a"),
        (4, "short lines\nshort line\n\nlast", "b"), (5, None, "b"), (6, "", "b"), (7, LONG, "b"), (None, "null id", "b"),
        (8, "beta alpha delta gamma epsilon zeta eta theta iota", "b"),
    ]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in deduplicate_lines(documents(spark, rows)).collect()}
    assert found[1] == (f"{first}\n\nshort line", 0)
    assert found[2] == ("own line", 2) and found[3] == ("", 2) and found[4] == ("short lines\n\nlast", 1)
    assert found[5] == (None, 0) and found[6] == ("", 0) and found[7] == (LONG, 0) and found[None] == ("null id", 0)
    assert found[8][1] == 0


def test_short_lines_one_character_apart_go(spark):
    rows = [(1, "Copyright 2023 Example Media, all rights reserved\nShare this article now\npage 1", "a")]
    rows += [(2, "Copyright 2024 Example Media, all rights reserved\nShare this artcle now\npage 2", "a")]
    rows += [(3, "Share thiss article now\nShare that article now\nS h a r e d", "b")]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in deduplicate_lines(documents(spark, rows)).collect()}
    assert found[1] == (rows[0][1], 0) and found[2] == ("page 2", 2) and found[3] == ("Share that article now\nS h a r e d", 1)


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(k, words(0, 5 + k % 7), "abc"[k % 3]) for k in range(600)] + [(None, None, None), (700, "", "a"), (701, "one", None)]
    docs = documents(spark, rows)
    mixed = [r.asDict() for r in mix_sources(docs).drop("turn").collect()]
    taken, target, size = {}, {}, {}
    for r in mixed:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["passes"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
        assert 0 <= r["passes"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] for s in size) and all(abs(taken[s] - target[s]) <= 24 for s in size)
    assert target["b"] / target["c"] == pytest.approx(2)
    order = lambda rs: sorted(map(repr, rs))
    assert order(mixed) == order(r.asDict() for r in mix_sources(docs).drop("turn").collect())
    repeated = mixed_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r["passes"] for r in mixed)


def test_quality_measures_and_common_lines(spark):
    footer = " ".join(f"footer{k}" for k in range(60))
    rows = [(k, f"{footer}\n{words(100 * k, 20)}", "a") for k in range(30)] + [(40, words(9000, 60), "a")]
    rows += [(41, "a b c a b c", "a"), (42, None, None), (43, "x # | x\nx # | x\n \n \n", "a")]
    found = {r["id"]: r for r in quality_rules(documents(spark, rows)).collect()}
    assert not found[0]["kept"] and not found[0]["base_failed"] and found[0]["n_common_words"] == 60
    assert found[40]["kept"] and found[42]["n_words"] == 0 and not found[42]["kept"]
    assert tuple(found[41])[1:6] == (6, 6, 0, 0, 6) and tuple(found[43])[1:6] == (8, 8, 4, 1, 8)


def test_common_lines_go_on_hosts_of_any_size(spark):
    rows = [(k, f"Own {k}\nShare  this page\n\nlast {k}" if k < 30 else f"other {k}", "a") for k in range(7000)]
    rows += [(7001, "share this PAGE", "a"), (7002, "share this page\nend", "b"), (7003, None, "a")]
    found = {r["id"]: (r["text"], r["n_common_words"]) for r in quality_rules(documents(spark, rows)).collect()}
    assert found[3] == ("Own 3\n\nlast 3", 3) and found[7001] == ("", 3)
    assert found[7002] == ("share this page\nend", 0) and found[7003] == (None, 0)


def test_copies_of_a_text_count_once(spark):
    rows = [(k, words(0, 60) + "\nshared line", "a") for k in range(30)] + [(100 + k, words(100 * k, 60) + "\nshared line", "a") for k in range(1, 20)]
    found = {r["id"]: (r["kept"], r["n_common_words"]) for r in quality_rules(documents(spark, rows)).collect()}
    assert len(found) == 49 and set(found.values()) == {(True, 0)}
    more = quality_rules(documents(spark, [*rows, (200, words(9000, 60) + "\nshared line", "a")])).collect()
    assert {(r["kept"], r["n_common_words"]) for r in more} == {(True, 2)}


def test_pages_keep_articles_on_common_layouts(spark):
    article = "<article><header class='entry-header'><h1>Title</h1></header><p>Own text</p></article>"
    comment = "<article class='comment'><p>me too</p></article>"
    pages = [
        f"<title>Site</title><body><form action='/'>{article}</form></body>",
        f"<div class='layout has-sidebar'>{article}<div class='sidebar'>more</div></div>",
        f"<body>{article}<section class='comments'>{comment}</section></body>",
        f"<body>{article}{comment}</body>",
        f"<body>{article}<form><input>Write to us</form></body>",
    ]
    given = spark.createDataFrame([(k, f"http://{k}.example/", html) for k, html in enumerate(pages)], "page_id bigint, url string, html string")
    assert {r["text"] for r in extract_pages(given).collect()} == {"Title\nOwn text"}


def test_equal_pages_keep_their_text(spark):
    rows = [(k, "http://h.example/", "<body><div><p>One text</p><p>for all</p></div></body>") for k in range(12)]
    rows += [(50 + k, "http://h.example/", f"<body><div><p>Only a slogan</p></div><!-- {k} --></body>") for k in range(12)]
    found = {r["id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {k: "One text\nfor all" for k in range(12)} | {50 + k: "Only a slogan" for k in range(12)}


def test_pages_lose_templates_but_not_quoted_paragraphs(spark):
    page = "<body><div><p>Site slogan</p></div><div>Own text {k} &amp; more<br>next <b>bold</b></div><script>var a='</p>'</script></body>"
    rows = [(k, "http://h.example/x", page.format(k=k)) for k in range(12)]
    rows += [(20, "http://h.example/y", "<article><h1>T</h1><p>Site slogan</p><div class='comments'>me too</div></article><nav>x</nav>")]
    rows += [(21, None, None), (22, "no address", ""), (23, "", "<p>open <i>tags <![if x]> &#x41; <"), (24, "u", "plain")]
    found = {r["id"]: r for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3]["text"] == "Own text 3 & more next bold" and found[3]["n_chars"] == 27
    assert found[20]["text"] == "T\nSite slogan" and found[21]["text"] == found[22]["text"] == "" and found[24]["text"] == "plain"
    assert main_text(parse("<div>" * 5000 + "deep"), set()) == "deep"


def test_templates_of_few_pages_go_on_large_hosts(spark):
    page = "<body><div><p>Own text {}</p></div>{}</body>"
    rows = [(k, "http://h.example/x", page.format(k, "<div>Section offer</div>" if k < 15 else "")) for k in range(400)]
    found = {r["id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {k: f"Own text {k}" for k in range(400)}


def test_licences_from_notices_and_nearest_folder(spark):
    rows = [
        ("p/LICENSE", "Released under the MIT License."), ("p/q/COPYING", "All rights reserved."), ("p/a.txt", "none"),
        ("p/q/r/b.txt", None), ("p/q/c.txt", "text\n# Licensed under the Apache License, Version 2.0.\nmore"), ("z/d.txt", ""), (None, "x"),
    ]
    found = {r["path"]: (r["license"], r["origin"]) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["p/a.txt"] == ("MIT", "inherited") and found["p/q/r/b.txt"] == ("proprietary", "inherited")
    assert found["p/q/c.txt"] == ("Apache-2.0", "notice") and found["z/d.txt"] == found[None] == (None, None)


def test_whole_licence_texts_and_headers_decide(spark):
    texts = dict(license_texts())
    gnu = "/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
    gnu += " * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.\n */\nint main;\n"
    rows = [
        ("b/LICENSE", "Copyright (c) 2020, Some Body\nAll rights reserved.\n\n" + texts["BSD-3-Clause"]), ("b/x.c", "int x;"),
        ("m/COPYING", "Copyright 2021 Some Body\n\n" + texts["MIT"].split("\n", 2)[2]), ("two.c", gnu.format(2)), ("three.c", gnu.format(3)),
        ("g/LICENSE", texts["GPL-3.0"]), ("l/LICENSE", texts["LGPL-3.0"]), ("own.py", "# Copyright 2020 Some Body\n# All rights reserved.\nx = 1"),
        ("prose.py", "# Copyright 2020 Some Body\n# " + "the use of this and of the other is in the hands of the reader " * 30),
    ]
    found = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "b/LICENSE": "BSD-3-Clause", "b/x.c": "BSD-3-Clause", "m/COPYING": "MIT", "two.c": "GPL-2.0", "three.c": "GPL-3.0",
        "g/LICENSE": "GPL-3.0", "l/LICENSE": "LGPL-3.0", "own.py": "proprietary", "prose.py": None,
    }


def test_pieces_decode_losslessly_and_match_the_library_without_dropout(spark):
    from sentencepiece import SentencePieceProcessor

    model = pieces.read_model(os.environ["TOKENIZER_DIR"])
    texts = ["Hello  wörld\n\tx 漢𐍈", "", " ", "a", "x" * 300 + " end", "thequickbrownfox" * 9, "▁ mark", "the cat sat on the mat " * 40, None]
    docs = documents(spark, [(k, t, "a") for k, t in enumerate(texts)])
    library = SentencePieceProcessor(model_proto=model)
    plain = {r["id"]: r["pieces"] for r in pieces.encode(docs, model, dropout=0.0).collect()}
    assert all(plain[k] == library.encode(t or "") for k, t in enumerate(texts) if "▁" not in (t or ""))
    varied = pieces.encode(docs, model, dropout=0.3, seed=1)
    assert all(r["lossless"] for r in varied.collect())
    assert {r["id"]: r["text"] for r in pieces.decode(varied, model).collect()} == {k: t or "" for k, t in enumerate(texts)}
    other = {r["id"]: r["pieces"] for r in pieces.encode(docs, model, dropout=0.3, seed=2).collect()}
    assert other[7] != {r["id"]: r["pieces"] for r in varied.collect()}[7]


def test_short_and_long_words_merge_alike():
    vocabulary = pieces.Vocabulary(pieces.read_model())
    candidates = pieces._Candidates(vocabulary, 0.2)
    for k, word in enumerate(["internationalization", "aaaaaaaa", "  the", "zqxj"]):
        symbols = vocabulary.chars[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        place = np.array([k * 977], np.uint64)
        short = pieces._merge_short(symbols[:, None], place, candidates)[:, 0]
        assert short.tolist() == pieces._merge_long(symbols, place[0], candidates).tolist()


def test_dropout_differs_between_occurrences_and_passes(spark):
    model = pieces.read_model()
    vocabulary = pieces.Vocabulary(model)
    long = "abcdefgh" * 8
    found, first = pieces.encode_texts(pa.array(["of " * 5000, f"{long} " * 40]), np.arange(2), vocabulary, 0.1, 0)
    plain, _ = pieces.encode_texts(pa.array(["of"]), np.arange(1), vocabulary, 0.0, 0)
    split = 5000 - (found[: first[1]] == plain[0]).sum()
    assert 300 < split < 1500
    later = found[first[1] :]
    begins = np.flatnonzero(vocabulary.written[vocabulary.places[later]] == ord(" "))
    assert len({tuple(w) for w in np.split(later, begins)}) > 10
    docs = spark.createDataFrame([(1, words(0, 300), 0), (1, words(0, 300), 1)], "doc_id bigint, text string, turn int")
    one, two = (r["pieces"] for r in pieces.encode(docs, model, pass_column="turn").collect())
    assert one != two


def test_disguised_insults_are_found_and_clean_texts_are_not(spark):
    clean = ["the garden is green and quiet", "we read a long letter today", "a river runs under the old bridge", "they cook rice with beans"]
    # "grobnik" is an invented insult.
    rows = [(k, f"{clean[k % 4]} number {words(k, 2)}" + (" you grobnik go away grobnik" if k % 5 == 0 else ""), "a") for k in range(400)]
    docs = documents(spark, rows)
    model = train_toxicity(docs, docs.withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int")))
    tests = [(1, "you gr0bn1k go away gr0bnik", "a"), (2, "you g r o b n i k go away g r o b n i k", "a"), (3, "YOU GROBNIK!!! GO AWAY GROBNIKKK", "a"), (4, clean[0], "a"), (5, None, "a"), (6, "", "a")]
    score = {r["doc_id"]: r["score"] for r in score_toxicity(documents(spark, tests), model, ["doc_id"]).collect()}
    assert min(score[1], score[2], score[3]) > 0.5 > max(score[4], score[5], score[6])


def test_words_of_any_length_and_script_are_restored(spark):
    # "grobnik" is an invented insult.
    texts = ["you grobnik go away", "the letter is on the table", "привет мир"] * 20
    model = language_model(documents(spark, [(k, t, "a") for k, t in enumerate(texts)]))
    restore = Restorer(model).restore
    assert restore("grobbnik") == restore("gro" + "b" * 5000 + "nik") == ["grobnik"] and restore("letter") == ["letter"]
    assert restore("you.grobnik.go.away.you.grobnik") == "you grobnik go away you grobnik".split()
    assert restore("приввет") == ["привет"]


def test_secrets_are_told_from_lookalikes(spark):
    assert coverage("gardenxxgarden", frozenset(["garden"])) == pytest.approx(12 / 14)
    # Made-up tokens, not real credentials.
    digest = F.sha1(F.col("id").cast("string"))
    ids = spark.range(300)
    found = ids.select(F.concat(F.lit('use token = "'), digest, F.lit('" here')).alias("text"), F.lit(1).alias("label"))
    found = found.unionByName(ids.select(F.concat(F.lit("see commit "), digest, F.lit(" here")).alias("text"), F.lit(0).alias("label")))
    forest = train_forest(found.withColumn("path", F.lit("src")), frozenset())
    value = "0f" * 10 + "3a9c" * 5
    rows = [(1, f'my token = "{value}" ok', "src"), (2, f"in commit {value} ok", None), (3, None, "a"), (4, "", "a"), (5, "plain words", "a")]
    result = {r["id"]: (r["candidate"], r["secret"]) for r in scan_secrets(documents(spark, rows), forest, frozenset()).collect()}
    assert result == {1: (value, True), 2: (value, False)}


def test_all_values_of_credentials_are_candidates(spark):
    # Made-up passwords, not real credentials.
    values = {
        'é password = "hunter2pass" ok': "hunter2pass", "db_password: a&b!c.d:e, next": "a&b!c.d:e", '{"api_key": "k1"}': "k1",
        "passphrase: correct horse battery": "correct horse battery", "pwd: str = 'x y'": "x y", "a token of thanks": None,
    }
    docs = documents(spark, [(k, t, "a") for k, t in enumerate(values)])
    found = {r["id"]: (r["start"], r["candidate"]) for r in find_candidates(docs, frozenset()).collect()}
    assert found == {k: (t.index(v), v) for k, (t, v) in enumerate(values.items()) if v}


def test_operators_take_empty_tables(spark):
    docs = documents(spark, [])
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    for result in (
        near_duplicates(docs), deduplicate_lines(docs), mix_sources(docs), mixed_documents(docs), quality_rules(docs),
        near_duplicate_vectors(vectors), pieces.encode(docs, pieces.read_model()),
        extract_pages(spark.createDataFrame([], "page_id bigint, url string, html string")),
        scan_licenses(spark.createDataFrame([], "path string, text string")),
        score_toxicity(docs, train_toxicity(docs, docs.withColumn("toxic", F.lit(0))), ["doc_id"]),
    ):
        assert result.count() == 0


def test_empty_batches_have_no_pieces():
    vocabulary = pieces.Vocabulary(pieces.read_model())
    found, first = pieces.encode_texts(pa.array(["", None], pa.string()), np.arange(2), vocabulary, 0.1, 0)
    assert len(found) == 0 and first.tolist() == [0, 0, 0]
