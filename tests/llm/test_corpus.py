"""Corpus operators against brute force on small made-up rows, odd ones included."""

import collections
import datetime as dt
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, keep_known_languages
from streamwright.llm import embedding_dedup, jobs, repeated_passages
from streamwright.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents, read_ranks
from streamwright.llm.components import connected_components
from streamwright.llm.embedding_dedup import link_near_vectors
from streamwright.llm.exact_dedup import build_directory, drop_copies, group_copies
from streamwright.llm.language_id import UNKNOWN, identify_languages, train_language_model
from streamwright.llm.licenses import FULL_TEXTS, full_texts, known_digests, scan_licenses
from streamwright.llm.main_text import extract_main_text, main_text
from streamwright.llm.packing import best_fit, bin_completion, pack_documents
from streamwright.llm.repeated_passages import remove_repeats
from streamwright.llm.sharding import shard_documents
from streamwright.llm.shingle_join import drop_near_duplicates, group_near_duplicates
from streamwright.llm.word_ids import WordIds

DOCS = "doc_id long, text string, lang string"


def words(rng, n, vocabulary=("alba", "Bero", "cinta", "dolu", "éva", "fin.", "gor,", "hüt")):
    return " ".join(rng.choice(vocabulary) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: exact and near copies, shared passages, repeated rows, nulls, empty and very long texts."""
    rng = random.Random(4)
    base, passage = words(rng, 120), words(rng, 90)
    rows = [(i, words(rng, rng.randint(1, 80))) for i in range(60)]
    rows += [(100 + i, base.replace(" ", f" x{i} ", i % 4)) for i in range(12)]
    rows += [(200 + i, f"{words(rng, 9)} {passage} {words(rng, i)}") for i in range(6)]
    rows += [(300, base), (301, base.upper().replace("É", "é").replace("Ü", "ü")), (302, None), (303, ""), (304, "  \n "), (None, "lone text"),
             (305, "one two"), (306, "One two"), (7, "same id, other text"), (305, "one two"), (307, words(rng, 30_000)), (308, "a" * 3000)]
    return spark.createDataFrame([(i, t, None) for i, t in rows], DOCS).repartition(5).cache()


def texts(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def test_shards_are_even_gapless_and_reproducible(docs):
    got = shard_documents(docs.withColumn("shard", F.lit("clash")), 7).collect()
    by_shard = collections.defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r.slot)
    assert len(got) == docs.count() and set(by_shard) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    place = lambda rows: sorted(str((r.doc_id, r.text_crc32, r.shard, r.slot)) for r in rows)
    assert place(shard_documents(docs.repartition(2), 7).collect()) == place(got)
    assert sorted((r.size, r.text_crc32) for r in got) == sorted(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in texts(docs))


def test_equal_texts_keep_their_largest_id(docs):
    groups = collections.defaultdict(list)
    for i, t in texts(docs):
        groups[lower(t or "")].append(i)
    got = group_copies(docs, bucket_keys=3).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == docs.count() and sum(r.kept for r in got) == len(groups)
    for r in got:
        ids = digest[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), max((i for i in ids if i is not None), default=None))
    assert drop_copies(docs).columns == docs.columns


def test_directory_splits_only_overfull_buckets(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"))
    directory = build_directory(keys, 100)
    filled = keys.select(F.shiftrightunsigned("key", 50).alias("cell")).join(directory, "cell").groupBy("bucket").count()
    assert filled.agg(F.max("count")).first()[0] <= 100 and filled.count() < 128


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 90)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), 90: 90, 100: 90}


@pytest.mark.parametrize("spread,recall", [(1.5, 1.0), (0.3, 0.99)])
def test_vectors_link_as_in_brute_force(spark, spread, recall):
    """All links between clearly near vectors; nearly all where many cosines lie just around the threshold."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    rows = [(i, [float(x) for x in centres[i % 40 if i < 150 else 0] + rng.standard_normal(16) * rng.choice([0.02, spread])], i % 2) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([x for _, _, x in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in link_near_vectors(table).collect()}
    found = np.array([got[i].n_links for i in range(300)])
    assert len(got) == 306 and (found <= near.sum(1)).all() and found.sum() >= recall * near.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
    if recall < 1:
        return
    least = np.arange(300)
    for _ in range(300):
        least = np.minimum(least, np.where(near, least, 300).min(1))
    assert [got[i].component_id for i in range(300)] == least.tolist()


def test_pairs_are_found_in_a_crowd_of_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "WINDOW", 32)
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    crowd = unit(unit(rng.standard_normal(64)) * 0.85 ** 0.5 + unit(rng.standard_normal((1500, 64))) * 0.15 ** 0.5)
    aside = rng.standard_normal((200, 64))
    aside = unit(aside - (aside * crowd[:200]).sum(1, keepdims=True) * crowd[:200])
    vectors = np.concatenate([crowd, 0.935 * crowd[:200] + (1 - 0.935 ** 2) ** 0.5 * aside])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    linked = {r.vec_id for r in link_near_vectors(table).where("n_links > 0").collect()}
    assert len(linked & set(range(1500, 1700))) >= 198


def test_near_duplicates_match_brute_force(docs):
    rows = texts(docs)
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    least = [i for i, _ in rows]
    for _ in range(6):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    known = [i for i in (least[a], least[b]) if i is not None]
                    least[a] = least[b] = min(known, default=None)
    want = sorted(str((i, len(s), c)) for (i, _), s, c in zip(rows, sets, least, strict=True))
    got = group_near_duplicates(docs.withColumn("tiles", F.lit(1))).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got) == want
    unique = drop_copies(docs)
    left = [i for i, _ in texts(drop_near_duplicates(unique))]
    assert len([i for i in left if i and (100 <= i < 112 or i in (300, 301))]) == 1 and {302, 303, 304} & set(left)


@pytest.mark.parametrize("local", [5000, 1])
def test_repeated_strings_go_everywhere(docs, monkeypatch, local):
    monkeypatch.setattr(repeated_passages, "LOCAL_CONTEXTS", local)
    data = [(t or "").encode() for _, t in texts(docs)]
    times = collections.Counter(b[p:p + 400] for b in data for p in range(len(b) - 399))
    want = []
    for b in data:
        gone = np.zeros(len(b) + 2, bool)
        for p in range(len(b) - 399):
            if times[b[p:p + 400]] > 1:
                gone[p + 1:p + 401] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[1:-1]])
        want.append((len(b), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    got = remove_repeats(docs).select("n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:3], bytes(r[3])) for r in got) == sorted(want)
    assert sum(w[1] for w in want) > 5000


def test_passages_of_over_50_words_are_cut_however_short(spark):
    rng = random.Random(5)
    own = [" ".join(f"{rng.randrange(16 ** 4):x}" for _ in range(60)) for _ in range(8)]
    passage, shorter = (" ".join(f"{rng.randrange(16 ** 4):x}" for _ in range(n)) for n in (51, 50))
    signs = "".join(chr(0x4E00 + rng.randrange(9000)) for _ in range(60))
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}", f"{own[3]} {shorter} {own[4]}", f"{own[5]} {shorter}",
             f"{own[6]} 一{signs}二", f"{own[7]} 三{signs}四", passage.replace(" ", "  "), "", "z" * 3000, None]
    want = [f"{own[0]} {own[1]}", f"{own[2]}\n", texts[2], texts[3], f"{own[6]} 一二", f"{own[7]} 三四", "", None]
    table = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], f"{DOCS}, n_chars long")
    got = {r.doc_id: r.text for r in cut_repeated_passages(spark, table, "").collect()}
    assert got == {i: t for i, t in zip([0, 1, 2, 3, 4, 5, 7, 9], want, strict=True)}


def test_packing_holds_every_piece_once(docs):
    got = pack_documents(docs, capacity=512).collect()
    tokens = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = collections.Counter()
    for (i, _), ids in zip(texts(docs), tokens.encode([t for _, t in texts(docs)]), strict=True):
        ids += b"\1\0\0\0"
        for k in range(0, len(ids), 2048):
            want[i, k // 2048, k // 4, len(ids[k:k + 2048]) // 4, zlib.crc32(ids[k:k + 2048])] += 1
    assert collections.Counter(tuple(r[:5]) for r in got) == want
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 512 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    assert -(-sum(r.length for r in got) // 512) <= len(sequences) <= len(best_fit([r.length for r in got], 512))


def fewest_bins(items, capacity):
    best = [len(items)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= items[i]}:
            k = rooms.index(room)
            place(i + 1, rooms[:k] + [room - items[i]] + rooms[k + 1:])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best[0]


def test_bin_completion_beats_best_fit_and_meets_the_optimum():
    rng = random.Random(1)
    cases = [sorted((rng.randint(10, 70) for _ in range(rng.randint(1, 10))), reverse=True) for _ in range(150)]
    found = [bin_completion(c, 100) for c in cases]
    assert all(sorted(x for b in f for x in b) == sorted(c) for f, c in zip(found, cases, strict=True))
    assert [len(f) for f in found] == [fewest_bins(c, 100) for c in cases]
    assert sum(map(len, found)) < sum(len(best_fit(c, 100)) for c in cases)


def test_word_ids_equal_the_tokenizers_own(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    odd = ["A Σ. ΑΣ, x", "it's DON'T. ... a.b,c 2.0, x.\nYé. Z", "İstanbul, İ.", "<|endoftext|> hi", "é ́. K.", "a\x1c.b . ,", None, ""]
    odd += [t for _, t in texts(docs)]
    for text, ids in zip(odd, WordIds(path).encode(odd), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_bpe_equals_tiktoken_and_decodes_back(docs):
    import tiktoken

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    odd = ["a  b", "a   b \n c", " lead", "trail ", "don't  we'll", "ab" * 500, "日本語 テキスト。", "x\0 y", None]
    odd += ["".join(rng.choice("ab '\n\tsé1.! \x1c") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    got = [np.frombuffer(x, "<i4").tolist() for x in ByteBpe(ranks).encode(odd)]
    assert got == [other.encode_ordinary(t or "") for t in odd]
    back = decode_documents(encode_documents(docs)).collect()
    assert sorted(bytes(r.decoded) for r in back) == sorted((t or "").encode() for _, t in texts(docs))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(3)
    sounds = {"aa": ["tal", "ku", "ren"], "bb": ["schi", "öt", "zwo"]}
    rows = [(i, "".join(rng.choice(sounds[lang]) + rng.choice(["", " "]) for _ in range(40)), lang)
            for i in range(80) for lang in sounds]
    table = spark.createDataFrame(rows, DOCS)
    model = train_language_model(table.where("doc_id % 3 > 0"))
    got = identify_languages(table.where("doc_id % 3 = 0").withColumn("score", F.lit("clash")), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 ?!", None), (4, "\U0001F600 \U0001F680\U0001F389", None)], DOCS)
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, model).collect()} == {(UNKNOWN, 0.0)}
    assert identify_languages(spark.createDataFrame([(1, "\U00020000\U00020001", None)], DOCS), model).first().lang_pred != UNKNOWN
    nothing = train_language_model(table.limit(0))
    assert identify_languages(table.limit(1), nothing).first().lang_pred == UNKNOWN


def test_documents_stay_where_no_language_is_known(spark):
    table = spark.createDataFrame([(1, "Plain words.", None), (2, "字", None), (3, "12 ?!", None), (4, "", None), (5, None, None)], DOCS)
    assert {(r.doc_id, r.lang) for r in keep_known_languages(spark, table, "").collect()} == {(1, None), (2, None)}


def test_licences_match_whatever_their_spelling(spark):
    full = dict(FULL_TEXTS)["MIT"]
    rows = [(1, "Copyright (c) 2020 Somebody\n" + full.upper().replace(",", " ,")), (2, "Hello. Released under the MIT  LICENCE!\nMore."),
            (3, "Text on the MIT License as such."), (4, None), (5, "")]
    got = scan_licenses(spark.createDataFrame([(*r, None) for r in rows], DOCS), known_digests(spark)).collect()
    assert sorted((r.doc_id, r.license, r.whole_text, r.statements) for r in got) == [(1, "MIT", True, 0), (2, "MIT", False, 1)]


def test_whole_licence_files_are_known(spark):
    texts = dict(full_texts()[::-1])
    mit = f"The MIT License (MIT)\n\nCopyright (c) Somebody\n\n{texts['MIT']}"
    bsd = texts["BSD-3-Clause"][texts["BSD-3-Clause"].index("Redistribution"):]
    rows = [("MIT", mit), ("MIT", f"MIT License\n\nCopyright Some Body\n\n{texts['MIT']}"),
            ("BSD-3-Clause", f"Copyright 2020, Somebody\nAll rights reserved.\n\n{bsd}")]
    rows += [(name, " ".join(texts[name].split("  "))) for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0", "BSD-2-Clause")]
    table = spark.createDataFrame([(i, t, None) for i, (_, t) in enumerate(rows)], DOCS)
    got = {(r.doc_id, r.license) for r in scan_licenses(table, known_digests(spark)).where("whole_text").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(rows)}


def test_main_text_of_pages(spark):
    # Pages made up for the test.
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li>A<li>B</ul></nav>
      <div class="cookie-notice">We use cookies, many of them, all day long.</div>
      <div id="content"><h2>Fish &amp; chips</h2><p>First <b>line</b>,<br>of the  text.<p>Second; line.</div>
      <script>var a = "</p>";</script><div class="comments"><p>Nice post, I say, very nice indeed.</p></div><footer>End.</footer>"""
    assert main_text(page) == "Fish & chips\nFirst line, of the text.\nSecond; line."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows.withColumn("text", F.lit(dt.date(2026, 1, 1)))).collect()}
    assert got == {1: (main_text(page), 51), 2: ("", 0), 3: ("", 0)}


def test_main_text_keeps_every_part_of_an_article():
    # Pages made up for the test.
    parts = ["Title", *["A sentence, and more of it. " * 40] * 6, "In a list. " * 30, "Quoted words. " * 20, "In a table. " * 15]
    parts = [p.strip() for p in parts]
    inner = f"<h1>{parts[0]}</h1>{''.join(f'<p>{p}</p>' for p in parts[1:7])}"
    inner += f"<ul><li>{parts[7]}</ul><blockquote><p>{parts[8]}</p></blockquote><table><tr><td>{parts[9]}</table>"
    menu = "<div><ul><li><a href='/a'>One page</a><li><a href='/b'>Other page</a></ul></div>"
    for tag in ("article", "main", "div"):
        assert main_text(f"<body>{menu}<{tag}>{inner}</{tag}></body>").split("\n") == parts


def test_names_of_large_elements_do_not_hide_an_article():
    # Pages made up for the test.
    text = "<div class='article-header'><h1>Title</h1></div><p>One line, <span class='ad'>Buy!</span> and the rest.</p>"
    want = "Title\nOne line,\nand the rest."
    for page in (f"<body class='single has-sidebar'><article class='post comments-open'>{text}</article></body>",
                 f"<body class='sidebar'><main id='menu'>{text}</main></body>", f"<body><div class='widget'>{text}</div></body>",
                 f"<body><div class='ad'>{'More words than the article has. ' * 9}</div><article>{text}</article></body>"):
        assert main_text(page) == want


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    model = train_language_model(none)
    for result in (shard_documents(none, 3), group_copies(none), group_near_duplicates(none), remove_repeats(none), pack_documents(none),
                   encode_documents(none), identify_languages(none, model), scan_licenses(none, known_digests(spark)),
                   link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert result.count() == 0


def test_repeated_passages_shows_the_text_that_is_left(spark, tmp_path):
    # made-up texts for the test
    passage = " ".join(f"word{i}" for i in range(100))
    spark.createDataFrame([(1, f"Own start. {passage}"), (2, f"{passage} Other end."), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    left = jobs.repeated_passages(spark, str(tmp_path))
    assert {r.doc_id: r.text for r in left.collect()} == {1: "Own start. ", 2: " Other end.", 3: ""}
    assert left.where(F.sha2("text", 256) != F.col("kept_sha256")).count() == 0
