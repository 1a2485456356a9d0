"""Operators on small tables made for the tests, odd rows included."""

import math
import os
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import brute_force as plain
from wordtide.llm import (chat, components, decontamination, language, line_dedup, lm_scoring, packing, quality,
                          secret_scan, sharding, simhash_dedup)

PROSE = " ".join(f"{a}{b}" for a in ("mor", "tel", "san", "vik", "dor", "pel", "run", "gar") for b in ("an", "el", "is", "ot", "um", "ar", "en", "ik"))
OTHER = " ".join(reversed(PROSE.split()))
#: Columns beyond id and text, named like those that operators add or use inside.
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, n_words STRING, score STRING, shard STRING, length STRING, h1 STRING, n STRING"
ODD = [(1, PROSE), (1, PROSE), (2, None), (None, PROSE), (3, ""), (4, "   \n\t\n "), (5, OTHER + "\n" + PROSE),
       (6, "x" * 200_000), (7, "é  ß 字 " * 30), (5, "another text under the id of five")]
ITEMS = [(10, PROSE[:200]), (11, None), (12, ""), (13, "just four words here"), (None, PROSE[:100])]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    rows = ODD if request.param == "odd" else []
    return spark.createDataFrame([(i, t, "xx", "a", "b", "c", "d", "e", "f") for i, t in rows], SCHEMA).repartition(3)


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.select("doc_id", "text").collect())


def test_row_filters_keep_columns(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id BIGINT, text STRING")
    for kept in (quality.drop_low_quality(docs), simhash_dedup.drop_near_copies(docs),
                 decontamination.drop_contaminated(docs, items), decontamination.cut_contaminated(docs, items)):
        assert kept.columns == docs.columns
        assert kept.count() <= docs.count()


def test_decontamination(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id BIGINT, text STRING")
    clean = texts(decontamination.drop_contaminated(docs, items))
    assert clean == Counter({k: n for k, n in texts(docs).items() if PROSE not in (k[1] or "")})
    cut = decontamination.cut_contaminated(docs, items)
    assert cut.count() == docs.count()
    assert cut.where(F.col("text").contains(PROSE[:60])).count() == 0


def test_cut_keeps_what_surrounds_a_passage(spark):
    docs = spark.createDataFrame([(1, "(Before, it. JUST four-words here! After")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame(ITEMS, "item_id BIGINT, text STRING")
    assert decontamination.cut_contaminated(docs, items).first().text == "(Before, it. After"


def test_near_copies_leave_one_row_of_each_group(docs):
    kept = texts(simhash_dedup.drop_near_copies(docs))
    if docs.count():
        # the three texts without words are one group, as are the copies of the prose
        assert kept[1, PROSE] == 1 and (None, PROSE) not in kept and kept[2, None] == 1 and (3, "") not in kept


def test_near_copies_need_no_ids(spark):
    rows = [(None, PROSE), (None, OTHER), (None, PROSE), (7, "some text under the id of seven"), (7, "quite another one with the same id"),
            (7, "some text under the id of seven")]
    kept = simhash_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert texts(kept) == Counter(set(rows))


def test_lines(docs):
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.count() == docs.count()
    found = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in kept.collect()}
    if docs.count():
        assert {(1, PROSE, 1, 0), (None, PROSE, 1, 0), (5, OTHER, 2, 1), (2, None, 1, 0)} <= found


def test_columns_are_added_to_every_row(spark, docs):
    ranks = packing.read_ranks(os.environ["TOKENIZER_DIR"])
    model = language.train(docs)
    n = docs.count()
    for made, new in ((language.detect_language(docs, model), ["lang_pred", "score"]),
                      (lm_scoring.score_documents(docs, docs, ranks), ["score", "n_tokens", "base_score"]),
                      (secret_scan.find_secrets(docs, secret_scan.train_ratio(secret_scan.labelled_strings(docs))), ["known", "secrets"]),
                      (quality.quality_report(docs), ["n_words", "kept"]),
                      (sharding.assign_shards(docs, sharding.even_map(sharding.slot_bytes(docs), 4)), ["vslot", "shard"])):
        assert set(new) <= set(made.columns) and made.select(new).dropna().count() == n
    packed = packing.pack(packing.token_pieces(docs, ranks))
    assert packed.where("piece = 0").count() == n


def test_numbers_are_not_letters():
    model = language.LanguageModel({"half": {"en": 1}}, {}, ["en"])
    assert language.WORD.findall("½ half² Ⅷ 12_") == ["half"] and model.word_scores("half").shape == (1,)


def test_rare_languages_are_learned(spark):
    common, rare = PROSE.split(), "zuq wix yoz quj zuq wix yoz quj"
    rows = [(" ".join(common[i % 32:i % 32 + 32]), "aa") for i in range(3000)] + [(rare, "zz")]
    model = language.train(spark.createDataFrame(rows, "text STRING, lang STRING"), train_docs=100, terms=20)
    assert model.languages == ["aa", "zz"] and set(rare.split()) <= set(model.words)
    seen = language.detect_language(spark.createDataFrame([("wix zuq",), (PROSE,)], "text STRING"), model)
    assert [r.lang_pred for r in seen.collect()] == ["zz", "aa"]


def test_rebalancing_moves_few_bytes(spark, tmp_path):
    sizes = [(7 * i) % 23 + 1 for i in range(512)]
    first = sharding.even_map(sizes, 4)
    grown = sharding.rebalanced_map(first, sizes, 5)
    assert all(a == b or b == 4 for a, b in zip(first, grown))
    assert sum(n for n, a, b in zip(sizes, first, grown) if a != b) == pytest.approx(sum(sizes) / 5, rel=0.02)
    path = str(tmp_path / "map")
    sharding.save_map(spark, path, 0, first)
    sharding.save_map(spark, path, 1, grown)
    assert sharding.load_map(spark, path) == grown and sharding.load_map(spark, path, 0) == first


def test_chat_events_fold_into_final_messages(spark):
    # made-up events: a streamed answer, its regeneration, and an edited question
    events = [(1, 0, 1, "delta", "user", "Hi <b>"), (1, 1, 2, "delta", "assistant", "wro"), (1, 1, 3, "delta", "assistant", "ng"),
              (1, 1, 4, "regenerate", "assistant", None), (1, 1, 5, "delta", "assistant", "ri"), (1, 1, 6, "delta", "assistant", "ght\\l"),
              (1, 1, 6, "delta", "assistant", "ght\\l"), (1, 0, 7, "edit", "user", "Hello </turn>\n<turn assistant>"), (2, 0, 1, "delta", None, None)]
    log = spark.createDataFrame(events, "conv_id BIGINT, turn INT, seq INT, kind STRING, role STRING, text STRING")
    made = chat.render(chat.fold_messages(log)).select("conv_id", chat.parse(F.col("formatted")).alias("turns"),
                                                       chat.loss_text(F.col("segments")).alias("loss"))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in made.collect()}
    assert found == {1: ([("user", "Hello </turn>\n<turn assistant>"), ("assistant", "right\\l")], "right\\l"), 2: ([("", "")], "")}


def test_random_strings_are_told_from_identifiers(spark):
    # made-up credentials and names
    draw = random.Random(1)
    secret = ["".join(draw.choices(string.ascii_letters + string.digits, k=20)) for _ in range(300)]
    names = ["configurationManager", "responseHandlerFactory", "temperature_reading", "international_orders"]
    samples = spark.createDataFrame([(s, True) for s in secret] + [(s, False) for s in names * 10], "string STRING, random BOOLEAN")
    ratio = secret_scan.train_ratio(samples)
    docs = spark.createDataFrame([(1, "use k8Wq2TzL5vXn9RbY3mPd now"), (2, "see configurationFactoryHandler now")], "doc_id BIGINT, text STRING")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs, ratio).collect()}
    assert found == {1: [(4, 3, 24)], 2: []}


def test_secrets_of_any_alphabet_are_found(spark):
    # made-up credentials
    draw = random.Random(2)
    known = ["".join(draw.choices(a, k=40)) for a in (string.ascii_letters + string.digits, "0123456789abcdef") for _ in range(3000)]
    ordinary = [*PROSE.split(), *map(str, range(10**6, 10**6 + 10**5, 97)), "github", "credential", "for_deploy"] * 5
    ratio = secret_scan.train_ratio(spark.createDataFrame(
        [(s, True) for s in known] + [(s, False) for s in ordinary], "string STRING, random BOOLEAN"))
    hidden = ["".join(draw.choices(a, k=32)) for a in (string.ascii_uppercase + string.digits, string.ascii_letters + string.digits,
                                                       string.ascii_lowercase + string.digits) for _ in range(30)]
    written = [*hidden, *(f"github_credential_for_deploy={s[:12]}" for s in hidden)]  # short values too
    plain_text = [PROSE.replace(" ", "_"), "github_credential_for_deploy=moranmorel", "1000970100194010"]
    docs = spark.createDataFrame([(i, f"use {s} now") for i, s in enumerate(written + plain_text)], "doc_id BIGINT, text STRING")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs, ratio).collect()}
    missed = [s for i, s in enumerate(written) if found[i] != [(4, 3, 4 + len(s))]]
    assert not missed and not any(found[len(written) + i] for i in range(len(plain_text)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 8)
    prints = {i: (1 << i % 61) ^ (1 << i % 13) ^ (i << 50 if i % 5 == 0 else 0) for i in range(300)}
    df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "doc_id BIGINT, fingerprint BIGINT")
    found = {r.doc_id: r.component_id for r in simhash_dedup.group_near_copies(df).collect()}
    assert found == plain.components(prints)


def test_spelled_out_tokens_are_encoded_as_such(spark):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = ["<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|>b\n<|endoftext|><|endoftext|>  c", "ends in  <|endoftext|>\n", "<|endoftext |>"]
    made = packing.token_pieces(spark.createDataFrame([(t,) for t in rows], "text STRING"), packing.read_ranks(folder))
    found = {r.text: [*memoryview(r.ids).cast("I")] for r in made.collect()}
    assert found == {t: [*whole.encode(t, add_special_tokens=False).ids, packing.END] for t in rows}


def test_best_fit_fills_sequences():
    counts = {n: 1 + n * 7 % 5 for n in range(1, 65)}
    used = Counter()
    for length, _, first, each, offset in packing.best_fit(counts, 64):
        assert offset + each * length <= 64
    total = sum(n * c for n, c in counts.items())
    runs = sorted(packing.best_fit(counts, 64))
    for (length, rank, first, each, _), after in zip(runs, [*runs[1:], (None,) * 5]):
        upto = after[1] if after[0] == length else counts[length]
        for i in range(upto - rank):
            used[first + i // each] += length
    assert sum(used.values()) == total and max(used.values()) <= 64 and len(used) <= -(-total // 64) + 1


def test_every_length_can_be_common(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED", 1)
    pieces = spark.range(3 * packing.SEQUENCE).selectExpr("id AS doc_id", f"1 + id % {packing.SEQUENCE} AS length")
    sequences = {}
    for r in packing.pack(pieces).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == 3 * packing.SEQUENCE
    for places in sequences.values():
        places.sort()
        assert [a + n for a, n in places[:-1]] == [a for a, _ in places[1:]] and places[0][0] == 0 and sum(places[-1]) <= packing.SEQUENCE


def all_cuts(text, chances):
    """Summed probability of all ways to cut ``text`` into pieces."""
    if not text:
        return 1.0
    return sum(chances[text[:n]] * all_cuts(text[n:], chances) for n in range(1, len(text) + 1) if text[:n] in chances)


def test_lattice_sums_all_cuts():
    chances = {b"a": 0.2, b"b": 0.1, b"ab": 0.3, b"ba": 0.05, b"aba": 0.01, b" a": 0.02, b" ": 0.1}
    cuts = lm_scoring.Lattice(chances)
    for text in (b"a", b"ab", b"abab", b" abaab", b"bbbaabaabab"):
        assert cuts.known[text] == pytest.approx(math.log10(all_cuts(text, chances)))
    assert cuts.score(b"ab" * 5000) == pytest.approx(2 * cuts.score(b"ab" * 2500), rel=0.01)  # far below what a float holds


def test_text_without_spaces_is_not_remembered():
    encoder = packing.Encoder(packing.read_ranks(os.environ["TOKENIZER_DIR"]))
    long = "ab" * 3000
    assert encoder.encode(f"one {long} two") == b"".join(map(encoder.known.function, ("one", f" {long}", " two")))
    assert set(encoder.known) == {"one", " two"}
