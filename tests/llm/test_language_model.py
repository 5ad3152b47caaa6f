import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelfold import runtime
from pixelfold.llm import blocks, queries
from pixelfold.llm.language_model import encoding, model, scoring, training, trie
from pixelfold.llm.language_model.elias_fano import EliasFano, PackedIntegers
from pixelfold.llm.language_model.trie import Trie, to_trigrams
from tests.llm.support import collect_by_id, documents, split_lowercase_words

INTEGERS = st.integers(-(2**63), 2**63 - 1)


def chain_text(seed, length=60):
    """Generate Markov chain text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [1, 2]
    for _ in range(length):
        words.append(
            (words[-1] + 2 * words[-2] + 1) % 12
            if rng.random() < 0.8
            else rng.randrange(12)
        )
    return " ".join(f"w{word}" for word in words)


def zipf_texts(seed, n_texts):
    """Generate texts with Zipf-distributed words: a few are very frequent, and many occur once or twice."""
    word_ids = np.random.default_rng(seed).zipf(1.3, (n_texts, 30)) % 3000
    return [" ".join(f"w{word_id}" for word_id in row) for row in word_ids]


def fit_and_score_zipf_texts(spark, location, **options):
    """Train a model and return it with its scores for 20 training texts and 40 held-out texts."""
    lm = training.train(documents(spark, zipf_texts(0, 300)), str(location), **options)
    rows = collect_by_id(
        scoring.score(documents(spark, zipf_texts(0, 20) + zipf_texts(1, 40)), lm)
    )
    return lm, [rows[doc_id].score for doc_id in range(60)]


@pytest.fixture(scope="module")
def one_shard_scores(spark, tmp_path_factory):
    return fit_and_score_zipf_texts(
        spark, tmp_path_factory.mktemp("one-shard") / "model"
    )[1]


def kneser_ney(counts, unigrams):
    def build_estimator(ngram_counts):
        n = Counter(ngram_counts.values())
        scale = n[1] / (n[1] + 2 * n[2])
        discounts = {
            k: min(max(k - (k + 1) * scale * n[k + 1] / n[k], 0.1), k - 0.01)
            for k in (1, 2, 3)
        }
        successors = defaultdict(dict)
        for (*context, word), count in ngram_counts.items():
            successors[tuple(context)][word] = count, discounts[min(count, 3)]

        def compute_probability(context, word, lower_order_prob):
            if context not in successors:
                return lower_order_prob
            total, discount_mass = map(sum, zip(*successors[context].values()))
            count, discount = successors[context].get(word, (0, 0))
            return (count - discount + discount_mass * lower_order_prob) / total

        return compute_probability

    trigram_prob = build_estimator(counts)
    bigram_prob = build_estimator(Counter(trigram[1:] for trigram in counts))
    return lambda u, v, w: trigram_prob((u, v), w, bigram_prob((v,), w, unigrams[w]))


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 2**30)), min_size=1, max_size=300
    )
)
def test_elias_fano_access_and_successor(deltas):
    values = np.cumsum(deltas)
    sequence = EliasFano.of(values)
    assert (sequence[np.arange(len(values))] == values).all()
    targets = np.r_[0, values, values + 1, np.maximum(values - 1, 0), 2**50]
    indices, is_match = sequence.successor(targets)
    assert (indices == np.searchsorted(values, targets)).all() and (
        is_match == np.isin(targets, values)
    ).all()


def test_successor_avoids_individual_searches_for_dense_targets(monkeypatch):
    values = np.cumsum(np.random.default_rng(0).integers(0, 128, 10_000))
    sizes = []
    search = EliasFano._search
    monkeypatch.setattr(
        EliasFano,
        "_search",
        lambda self, keys: sizes.append(len(keys)) or search(self, keys),
    )
    targets = np.r_[values[3001:5000], values[3001:5000] + 1]
    indices, is_match = EliasFano.of(values).successor(targets)
    assert (indices == np.searchsorted(values, targets)).all() and (
        is_match == np.isin(targets, values)
    ).all()
    assert sizes == [2]


@pytest.mark.parametrize("shift", [0, 15, 34])
def test_count_paths_handles_any_id_width(shift):
    paths = to_trigrams(*np.random.default_rng(0).geometric(0.3, (3, 2000)) << shift)
    distinct, counts = trie.count_paths(paths)
    assert list(zip(map(tuple, distinct.T), counts)) == sorted(
        Counter(map(tuple, paths.T)).items()
    )


@pytest.mark.parametrize("width", [0, 1, 7, 8, 19, 56])
def test_packed_integers_support_arbitrary_slices(width):
    values = np.random.default_rng(0).integers(0, 2**width, 64)
    packed = PackedIntegers.of(values, width)
    for start, stop in itertools.combinations_with_replacement(range(65), 2):
        assert packed.stretch(start, stop).tolist() == values[start:stop].tolist()


@pytest.mark.parametrize("bits", [0, 5, 47, 48, 63])
@pytest.mark.parametrize("n_keys", [0, 1, 2**16, 2**22 + 1])
def test_stable_argsort_handles_any_key_width(bits, n_keys):
    keys = np.random.default_rng(0).integers(0, 2**bits, n_keys)
    keys[1::2] = keys[:-1:2] ^ keys[1::2] & 1
    assert (trie.stable_argsort(keys) == np.argsort(keys, kind="stable")).all()


def test_elias_fano_is_compact():
    sequence = EliasFano.of(
        np.cumsum(np.random.default_rng(0).integers(1, 128, 10_000))
    )
    assert (
        8 * (sequence.highs.nbytes + sequence.lows.words.nbytes) / 10_000
        < 2 + math.log2(64) + 0.1
    )


@given(st.lists(st.tuples(INTEGERS, INTEGERS), min_size=1))
def test_blocks_round_trip(records):
    assert (
        list(zip(*blocks.unpack(blocks.pack(*np.array(records, np.int64).T))))
        == records
    )


def test_memory_mapped_trie_returns_kneser_ney_probabilities(tmp_path):
    counts = Counter(
        map(
            tuple,
            np.minimum(
                np.random.default_rng(0).geometric(0.15, (4000, 3)), 25
            ).tolist(),
        )
    )
    keys = to_trigrams(*np.array(list(counts)).T)
    trigrams = trie.sum_by_path(keys, np.array(list(counts.values())))
    orders = trigrams, trie.continuation_counts(trigrams[0])
    fitted_trie = Trie.estimate(
        *orders,
        [trie.estimate_discounts(trie.counts_of_counts(freqs)) for _, freqs in orders],
    )
    (tmp_path / "shard").write_bytes(fitted_trie.to_bytes())
    mapped_trie = scoring.open_trie(f"file:{tmp_path}/shard")
    unigrams = np.r_[0, np.full(27, 1 / 27)]
    assert not mapped_trie.words.labels.highs.flags.owndata

    grid = np.mgrid[1:28, 1:28, 1:28].reshape(3, -1)
    actual = mapped_trie.probability(to_trigrams(*grid), unigrams[grid[2]])
    expected = kneser_ney(counts, unigrams)
    assert actual == pytest.approx(
        [expected(*trigram) for trigram in grid.T.tolist()], rel=0.01
    )
    assert actual.reshape(-1, 27).sum(axis=1) == pytest.approx(1, abs=0.005)


def test_query_counts_every_token(spark, data_dir, texts):
    rows = collect_by_id(queries.language_model_scores(spark, data_dir))
    tokens = {
        doc_id: [*split_lowercase_words(text), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    assert rows.keys() == texts.keys()
    for doc_id, doc_tokens in tokens.items():
        assert rows[doc_id][1:5] == (
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        assert rows[doc_id].base_score == pytest.approx(base_score, rel=1e-10)
    assert (
        sum(rows[doc_id].base_score for doc_id in held_out)
        < sum(rows[doc_id].score for doc_id in held_out)
        < 0
    )


def test_sharded_model_learns_word_order_and_scores_identically_after_reload(
    spark, tmp_path
):
    location = str(tmp_path / "model")
    lm = training.train(
        documents(spark, list(map(chain_text, range(200)))),
        location,
        10,
        shard_tokens=1500,
    )
    assert (
        len(list((tmp_path / "model" / model.TRIES).iterdir())) > 5
        and lm.n_rare_words == 2
    )
    unseen = chain_text(1000)
    docs = documents(
        spark,
        [
            unseen,
            " ".join(random.Random(0).sample(unseen.split(), 62)),
            None,
            "",
            "never seen",
        ],
    )
    rows = collect_by_id(scoring.score(docs, lm))
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[1].score < rows[0].base_score < rows[0].score - 15
    assert rows[2][1:] == rows[3][1:] and rows[4][1:3] == (3, 1)
    assert (
        collect_by_id(
            scoring.score(
                docs.repartition(3), model.LanguageModel.load(spark, location)
            )
        )
        == rows
    )


def test_scores_are_independent_of_shard_size(spark, tmp_path, one_shard_scores):
    lm, scores = fit_and_score_zipf_texts(spark, tmp_path / "model", shard_tokens=400)
    assert lm.symbols.counts.max() > 5 * 400
    assert scores == pytest.approx(one_shard_scores, abs=0.03)


@pytest.mark.parametrize(
    "options", [{"frequent_words": 0}, {"frequent_words": 10, "shard_tokens": 400}]
)
def test_trigrams_are_preserved_for_non_broadcast_words(
    spark, tmp_path, one_shard_scores, options
):
    lm, scores = fit_and_score_zipf_texts(spark, tmp_path / "model", **options)
    assert len(lm.symbols.hashes) <= 10
    assert scores == pytest.approx(one_shard_scores, abs=0.03)


def test_most_words_without_an_id_skip_the_join(spark, tmp_path):
    twice, once = (
        " ".join(f"{prefix}{i}" for i in range(500)) for prefix in ("twice", "once")
    )
    symbols = training.train(
        documents(spark, [twice, twice, once]), f"{tmp_path}/model", frequent_words=0
    ).symbols
    n_twice, n_once = (
        (symbols.trigrams(pa.array([text]))[0][2] < 0).sum() for text in (twice, once)
    )
    assert n_twice == 500 and n_once < 25


def test_input_is_scanned_twice_for_training_and_once_for_scoring(spark, tmp_path):
    n_read = spark.sparkContext.accumulator(0)

    def count_reads(texts: pa.Array) -> pa.Array:
        n_read.add(len(texts))
        return texts

    docs = documents(spark, zipf_texts(0, 50)).withColumn(
        "text", runtime.batch_udf(count_reads, "string")("text")
    )
    lm = training.train(docs, f"{tmp_path}/model", frequent_words=10)
    assert lm.symbols.n_joined_words and n_read.value == 2 * 50
    assert len(scoring.score(docs, lm).collect()) == 50 and n_read.value == 3 * 50


def test_probabilities_are_independent_of_id_width():
    ids = np.random.default_rng(0).geometric(0.2, (3, 3000))

    def compute_probabilities(ids):
        trigrams = encoding.unpack_trigrams(
            *blocks.unpack(blocks.pack(*encoding.pack_trigrams(to_trigrams(*ids))))
        )
        assert (trigrams == to_trigrams(*ids)).all()
        counts = trie.sum_by_path(trigrams[:, :2000], np.ones(2000, np.int64))
        fitted_trie = Trie.estimate(
            counts,
            trie.continuation_counts(counts[0]),
            [np.array(trie.DEFAULT_DISCOUNTS)] * 2,
        )
        return (
            Trie.from_buffer(fitted_trie.to_bytes())
            .probability(trigrams, np.full(3000, 0.01))
            .tolist()
        )

    assert (
        compute_probabilities(ids)
        == compute_probabilities(ids << 20)
        == compute_probabilities(ids << 34)
    )


def test_singleton_trigram_scores_higher_than_unseen_trigram(spark, tmp_path):
    lm = training.train(
        documents(spark, ["a b c", "d b e", "a", "c", "d", "e"]), f"{tmp_path}/model"
    )
    rows = collect_by_id(scoring.score(documents(spark, ["a b c", "a b e"]), lm))
    assert rows[0].score > rows[1].score + 0.1


def test_model_trained_on_empty_corpus_can_score(spark, tmp_path):
    lm = training.train(documents(spark, []), f"{tmp_path}/model")
    [row] = scoring.score(documents(spark, ["a b"]), lm).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score == pytest.approx(
        3 * math.log10(0.5), abs=1e-4
    )
