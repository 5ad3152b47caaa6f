from hypothesis import given
from hypothesis import strategies as st

from pixelfold.llm import queries
from pixelfold.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    make_prose,
    random_words,
    make_documents_df,
    split_words,
)


def deduplicate_sequentially(texts, rule=SpanRule()):
    """Remove previously seen sentence spans that meet the length thresholds, scanning the texts in ``doc_id`` order."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences = split_sentences(text or "")
        normalized, duplicate_indices = [
            tuple(split_words(sentence.lower())) for sentence in sentences
        ], set()
        for start in range(len(normalized)):
            span_hash, n_words = None, 0
            for stop in range(start + 1, len(normalized) + 1):
                span_hash = hash((span_hash, normalized[stop - 1]))
                n_words = n_words + len(normalized[stop - 1])
                if n_words >= rule.enough_words or (
                    stop - start >= rule.sentences and n_words >= rule.min_words
                ):
                    duplicate_indices.update(
                        range(start, stop) if span_hash in seen else ()
                    )
                    seen.add(span_hash)
                # Any longer span is covered by shorter spans that each meet the thresholds.
                if n_words - len(normalized[start]) >= 3 * rule.enough_words:
                    break
        deduplicated[doc_id] = text and "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
    return deduplicated


@given(st.text(alphabet='ab .!?"\n。'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_detects_sentence_boundaries():
    assert split_sentences('Is 3.5 "big?"  Yes.\n\nMenu\nEnd') == [
        'Is 3.5 "big?"  ',
        "Yes.\n\n",
        "Menu\n",
        "End",
    ]


@given(
    st.lists(
        st.sampled_from(["a", "B", "İ", "dd", "é", "\t", "\xa0"]),
        min_size=60,
        max_size=120,
    ).map(" ".join)
)
def test_run_on_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_removes_duplicate_including_trailing_short_sentences(spark):
    text = f"{make_prose(1, 4)} Yes. No. Thanks. Bye."
    rows = collect_by_id(
        remove_repeated_spans(
            documents(spark, [text, text, f"{text} {make_prose(2, 3)}"])
        )
    )
    assert [rows[doc_id].text for doc_id in range(3)] == [text, "", make_prose(2, 3)]


def test_deduplicates_passages_without_punctuation(spark):
    passages = [random_words(seed, 51) for seed in range(30)] + [["again"] * 51]
    unique_words = [
        [f"own{doc_id}-{i}" for i in range(20 + doc_id)]
        for doc_id in range(2 * len(passages))
    ]
    texts = [
        " ".join(words[:9] + passage + words[9:])
        for words, passage in zip(unique_words, 2 * passages)
    ]
    rows = collect_by_id(remove_repeated_spans(documents(spark, texts)))
    assert all(rows[doc_id].text == texts[doc_id] for doc_id in range(30))
    for doc_id in range(len(passages), len(texts)):
        remaining = split_words(rows[doc_id].text)
        assert (
            set(unique_words[doc_id]) <= set(remaining)
            and len(remaining) <= len(unique_words[doc_id]) + 51 - SpanRule().min_words
        )


def test_query_matches_sequential_reference(spark, data_dir, texts):
    rows = collect_by_id(queries.deduplicated_sentences(spark, data_dir))
    assert {
        doc_id: row.text for doc_id, row in rows.items()
    } == deduplicate_sequentially(texts)
    assert all(
        row.n_removed_chars == len(texts[i] or "") - len(row.text or "")
        for i, row in rows.items()
    )
    assert 0 < sum(row.n_removed_sentences > 0 for row in rows.values()) < len(rows) / 3


def test_removes_only_later_occurrences(spark):
    passage = make_prose(1, 4)
    unique_texts = [make_prose(seed, 2) for seed in (2, 3, 4)]
    texts = [
        f"{passage} {unique_texts[0]} {passage}",
        f"{unique_texts[1]}\n{passage.upper()} {unique_texts[2]}",
    ] + ["Yes. No. Thanks."] * 2
    rows = collect_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [rows[doc_id].text for doc_id in range(4)] == [
        f"{passage} {unique_texts[0]} ",
        f"{unique_texts[1]}\n{unique_texts[2]}",
        *texts[2:],
    ]
    assert [rows[doc_id].n_removed_sentences for doc_id in range(4)] == [4, 4, 0, 0]


def test_one_duplicate_row_keeps_its_text_and_null_ids_sort_last(spark):
    rows = remove_repeated_spans(
        make_documents_df(
            spark, [(None, make_prose(1)), (5, make_prose(1)), (5, make_prose(1))]
        )
    ).collect()
    assert sorted((str(row.doc_id), row.text) for row in rows) == [
        ("5", ""),
        ("5", make_prose(1)),
        ("None", ""),
    ]
