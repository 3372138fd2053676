"""Duplicates, benchmark overlap, token files and packing against brute force, on small rows made up for the tests."""

import itertools

import numpy as np
import pytest
from churnkit.llm import near_duplicates, packing, passages, phrase_index, token_files, tokens

TEXTS = "doc_id long, text string, class string, node string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts with copies, near copies, shared passages and odd rows; extra columns have names that operators use."""
    draw = np.random.default_rng(7)
    usual = [f"w{k}" for k in range(400)]
    texts = [" ".join(draw.choice(usual, draw.integers(1, 160))) for _ in range(60)]
    texts += texts[:5]
    for text in texts[5:20]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts.append("  ".join(words))
    shared = " ".join(draw.choice(usual, 70))
    texts += [f"{a} {shared} {b}" for a, b in zip(texts[20:30], texts[30:40], strict=True)]
    texts += [None, "", " \n", "one", "ONE", "one"]
    ids = [int(k) for k in draw.permutation(len(texts))]
    return list(zip(ids, texts, strict=True)), spark.createDataFrame([(*row, "x", "y") for row in zip(ids, texts, strict=True)], TEXTS)


def linked_groups(rows):
    """Shingle count and smallest linked id of each document, from all pairs."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[k : k + 2]) for k in range(max(len(words) - 1, 1))} if words else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


def test_near_duplicates_equal_brute_force(corpus):
    rows, docs = corpus
    found = near_duplicates.near_duplicates(docs, near_duplicates.Similarity(width=2)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_groups(rows)


def test_large_group_of_near_copies_meets_in_blocks(spark):
    draw = np.random.default_rng(9)
    rows = []
    for key in range(700):
        words = [f"w{k}" for k in range(80)]
        for place in draw.choice(80, 2 + 3 * (key % 9 == 0), replace=False):
            words[place] = f"x{draw.integers(10**9)}"
        rows.append((key, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, near_duplicates.Similarity(width=2)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_groups(rows)


def test_repeated_passages_equal_brute_force(corpus):
    rows, docs = corpus
    words = {key: (text or "").split() for key, text in rows}
    first = {}
    for key in sorted(words):
        for k in range(len(words[key]) - 19):
            first.setdefault(tuple(words[key][k : k + 20]), key)
    want = {}
    for key, own in words.items():
        gone = {k + j for k in range(len(own) - 19) if first[tuple(own[k : k + 20])] < key for j in range(20)}
        want[key] = len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)
    found = passages.remove_repeated_passages(docs, width=20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want


def test_benchmark_overlap_equals_brute_force(spark, corpus):
    rows, docs = corpus
    items = [(1, " ".join(rows[0][1].split()[:15])), (2, "one"), (3, None), (4, ""), (5, rows[3][1]), (5, rows[3][1]), (None, rows[4][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for key, text in rows:
        own, hit, named = (text or "").lower().split(), set(), set()
        for item, asked in items:
            asked = (asked or "").lower().split()
            for window in [asked[k : k + 13] for k in range(max(len(asked) - 13, 0) + 1)] if asked else []:
                for k in range(len(own) - len(window) + 1):
                    if own[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        named |= {str(item)} if item else set()
        want[key] = len(own), len(hit), sorted(named)
    found = phrase_index.benchmark_overlap(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want


def test_proximity_search_finds_terms_in_any_order(spark, scratch):
    docs = spark.createDataFrame([(1, "a x b y c"), (2, "c b a"), (3, "a x x x x b c"), (4, "a b")], "doc_id long, text string")
    phrase_index.build_index(docs.coalesce(1), f"{scratch}/index", chars=12)
    phrases = spark.createDataFrame([(0, ["a", "b", "c"])], "phrase long, terms array<string>")
    found = phrase_index.search(spark, f"{scratch}/index", phrases, span=4)
    named = found.join(phrase_index.indexed_documents(spark, f"{scratch}/index"), ["segment", "document"])
    assert {r.doc_id for r in named.collect()} == {1, 2}


def test_pieces_encode_like_the_library():
    texts = ["", "  a", " a b ", "a   b", "a \n b", "\n \n", "x\t y  z", "It's  don't <|endoftext|>b", "é É ﬁ, ok!", "a\n\n b",
             "a\x1c!!\x1c!b", "x\x85\x85y", "ΑΣ Σ é", "Hello, World\nnext 12 3.5"]
    for file in (tokens.BYTE_VOCABULARY, tokens.WORD_VOCABULARY):
        own = tokens.encoder(tokens.vocabulary(file))
        want = [own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(x, tokens.ID_TYPE).tolist() for x in own.encode(texts)] == want


def test_direct_access_reads_any_range():
    draw = np.random.default_rng(4)
    ids = (2.0 ** draw.uniform(0, 32, 3000)).astype(np.uint32)
    levels = token_files.encode_levels(ids)
    for start, stop in np.sort(draw.integers(0, 3001, (500, 2))):
        assert (token_files.read_tokens(levels, start, stop) == ids[start:stop]).all()
    assert not len(token_files.read_tokens(token_files.encode_levels(ids[:0]), 0, 0))


def test_token_files_round_trip(spark, corpus, scratch):
    rows, docs = corpus
    content = tokens.vocabulary(tokens.BYTE_VOCABULARY)
    token_files.write_token_files(docs, f"{scratch}/tokens", content, end_id=2)
    start = 0
    own = tokens.encoder(content)
    for row, (key, text) in zip(token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect(), sorted(
            rows, key=lambda x: x[0]), strict=True):
        want = own.encode([text or ""])[0] + b"\2\0\0\0"
        assert (row.doc_id, row.start, bytes(row.ids)) == (key, start, want)
        start += len(want) // 4


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    length = np.random.default_rng(6).integers(1, 100, 500)
    limits = packing.SequenceLimits(tokens=100, documents=5, attention=6000, rule=rule)
    sequence, offset = packing.best_fit(np.stack([length, np.ones_like(length), length**2], axis=1), limits)
    for k in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == k)
        own = own[np.argsort(offset[own])]
        assert len(own) == 1 or (len(own) <= 5 and (length[own] ** 2).sum() <= 6000)
        assert (offset[own] == np.cumsum(length[own]) - length[own]).all() and length[own].sum() <= 100


def test_packed_sequences_have_no_gaps_and_little_room(corpus):
    rows, docs = corpus
    limits = packing.SequenceLimits(tokens=256)
    found = packing.pack_documents(docs, tokens.vocabulary(tokens.WORD_VOCABULARY), 1, limits, block_tokens=2000).toPandas()
    for _, own in found.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.length.sum() <= 256 and (own.offset == own.length.cumsum() - own.length).all()
    assert found.sequence_id.nunique() <= 1.1 * found.length.sum() / 256 + 1
    assert found.doc_id.nunique() == len(rows) and (found.length[found.piece > 0] <= 256).all()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], TEXTS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert passages.remove_repeated_passages(docs).count() == 0
    assert phrase_index.benchmark_overlap(docs, benchmark).count() == 0
    assert packing.pack_documents(docs, tokens.vocabulary(tokens.WORD_VOCABULARY), 1).count() == 0




@pytest.mark.parametrize("file", [tokens.WORD_VOCABULARY, tokens.BYTE_VOCABULARY])
def test_letters_of_all_scripts_get_the_librarys_ids(file):
    encoder = tokens.PieceEncoder(tokens.vocabulary(file))
    letters = [chr(code) for code in range(0x41, 0x20000) if chr(code).isalpha() and not 0x3400 <= code <= 0xD7FF]
    texts = [f"in {letter}stanbul a{letter}, {letter}.\n{letter}b" for letter in letters[::7] + ["İ", "בּ", "क़"]]
    assert encoder.encode(texts) == [encoder._whole(text) for text in texts]


@pytest.mark.parametrize("file", [tokens.WORD_VOCABULARY, tokens.BYTE_VOCABULARY])
def test_words_are_encoded_once_for_all_texts(file, monkeypatch):
    encoder = tokens.PieceEncoder(tokens.vocabulary(file), held=6)
    asked = []
    letters = encoder._letters
    monkeypatch.setattr(encoder, "_letters", lambda words: asked.extend(words) or letters(words))
    texts = ["A river bends, a river", None, "a bends river. river;", "a b c d e f g, h"]
    assert list(encoder.encode_all(texts, chars=1)) == [encoder._whole(text or "") for text in texts]
    assert asked[:3] == [" river", " bends", " a"] and asked.count(" river") == 1
    assert len(encoder.known) <= 7


def test_large_segments_are_written_as_pages_of_their_own(spark, scratch):
    docs = spark.range(3).selectExpr("id AS doc_id", "repeat('a ', 300000) AS text").coalesce(1)
    phrase_index.build_index(docs, f"{scratch}/pages", chars=100)
    file = spark.read.parquet(f"{scratch}/pages").inputFiles()[0]
    java = spark._jvm.org.apache
    path = java.hadoop.fs.Path(file)
    reader = java.parquet.hadoop.ParquetFileReader.open(java.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration()))
    columns = [column for block in reader.getFooter().getBlocks() for column in block.getColumns()]
    pages = sum(reader.readOffsetIndex(column).getPageCount() for column in columns if column.getPath().toDotString() == "places")
    reader.close()
    assert pages == 3
