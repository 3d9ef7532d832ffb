import zlib

import pytest

from shelfrank.llm import language, queries
from shelfrank.llm.language import fit_dictionaries, identify_language
from tests.llm.corpus import SAMPLE_DIR, create_df, generate_text, read_sample_table

DDL = "doc_id long, text string, lang string"

# Two synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "north": "sk yr fjo rd hv øy ngt".split(),
    "south": "ia ella zo ci pu mma que".split(),
}
LABELLED_DOCS = [
    (n, generate_text(80, n, SYLLABLES_BY_LANGUAGE[lang]), lang)
    for n, lang in enumerate(["north", "south", "south"] * 20)
]


def test_classifies_held_out_sample_documents_accurately(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_table().to_pylist()}
    rows = queries.document_languages(spark, SAMPLE_DIR).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.95 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.05 * len(rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if zlib.crc32(b"%d" % n) % 4 == 2 else lang)
        for n, text, lang in LABELLED_DOCS
    ]
    create_df(spark, rows, DDL).write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.document_languages(spark, str(tmp_path)).select(
        "doc_id", "lang_pred"
    )
    assert dict(predictions_df.collect()) == {n: lang for n, _, lang in LABELLED_DOCS}


def test_scores_full_text_and_rejects_low_margin_predictions(spark):
    north, south = (
        generate_text(4000, "new", SYLLABLES_BY_LANGUAGE[lang])
        for lang in SYLLABLES_BY_LANGUAGE
    )
    texts = [
        north[:300].upper(),
        f"{north[:3000]} {south}",
        "это совсем другой язык " * 3,
        "12 + 34 = 46",
        None,
    ]
    predictions_df = identify_language(
        create_df(spark, enumerate(texts)),
        fit_dictionaries(create_df(spark, LABELLED_DOCS, DDL)),
    )
    actual = predictions_df.select("lang_pred", "rejected").collect()
    assert actual == [
        ("north", False),
        ("south", False),
        ("south", True),
        ("und", True),
        ("und", True),
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labelled_df = create_df(spark, LABELLED_DOCS, DDL)
    dictionaries = fit_dictionaries(
        labelled_df, samples_per_language=3, sample_chars=50
    )
    assert list(dictionaries) == ["south", "north"] and all(
        len(text.decode()) <= 154 for text in dictionaries.values()
    )
    assert dictionaries == fit_dictionaries(
        labelled_df.union(labelled_df).repartition(4), 3, 50
    )
    with pytest.raises(ValueError, match="labels"):
        fit_dictionaries(labelled_df, max_languages=1)


def test_single_language_is_scored_against_no_dictionary_baseline(spark):
    dictionaries = fit_dictionaries(
        create_df(spark, LABELLED_DOCS, DDL).filter("lang = 'north'")
    )
    docs_df = create_df(
        spark,
        enumerate(
            [
                generate_text(50, "new", SYLLABLES_BY_LANGUAGE["north"]),
                "это совсем другой язык",
            ]
        ),
    )
    assert [
        row.rejected for row in identify_language(docs_df, dictionaries).collect()
    ] == [False, True]
    assert {row.lang_pred for row in identify_language(docs_df, {}).collect()} == {
        "und"
    }


def test_scores_match_compressed_sizes_across_text_lengths(spark):
    dictionaries = fit_dictionaries(create_df(spark, LABELLED_DOCS, DDL))
    texts = [
        generate_text(size, size, SYLLABLES_BY_LANGUAGE[lang])
        for size in (1, 5, 30, 45, 300, 2000)
        for lang in SYLLABLES_BY_LANGUAGE
    ]

    def get_compressed_size(lang, text):
        data = f" {text} ".encode()
        compressor = language._build_compressor(dictionaries[lang])
        return sum(
            len(compressor.compress(data[offset : offset + 4096]))
            for offset in range(0, len(data), 4096)
        )

    for row in identify_language(
        create_df(spark, enumerate(texts)), dictionaries
    ).collect():
        best_lang, second_lang = sorted(
            dictionaries, key=lambda lang: get_compressed_size(lang, row.text)
        )
        assert (row.lang_pred, row.score) == (
            best_lang,
            1
            - get_compressed_size(best_lang, row.text)
            / get_compressed_size(second_lang, row.text),
        )


def test_ties_are_broken_by_language_order(spark):
    dictionary = generate_text(50, "twins").encode()
    row = identify_language(
        create_df(spark, [(1, generate_text(20, 1))]),
        {"zz": dictionary, "aa": dictionary},
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("zz", 0, True)
