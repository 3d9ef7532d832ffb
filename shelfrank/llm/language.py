"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import temp_column_name, valid_utf8_text
from shelfrank.operators.ranking import top_k

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()

# The lowest level that compares multiple candidate matches, which short texts require.
_COMPRESSION_LEVEL = 5

# Reset the compressor at this interval; on long texts its own history soon outweighs the dictionary.
_BLOCK_BYTES = 4096


def _normalize_text(text: str) -> bytes:
    """Lowercase, strip ASCII punctuation and digits, and collapse whitespace to avoid formatting bias."""
    return b" ".join(
        text.lower().encode().translate(None, _PUNCTUATION_AND_DIGITS).split()
    )


def fit_dictionaries(
    labelled_df: DataFrame,
    samples_per_language: int = 256,
    sample_chars: int = 1024,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang``, ordered by descending language frequency.

    The sample is bounded: for each language, up to ``sample_chars`` characters are taken from the middle of
    each of the ``samples_per_language`` texts with the lowest hashes. Raises ``ValueError`` if there are more
    than ``max_languages`` labels. Rows with no label or no letters are skipped, and texts are deduplicated.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    valid_df = valid_df.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    hashes = valid_df.select("lang", "draw").distinct()
    counts = (
        hashes.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"The rows have more than {max_languages} different labels")
    if not counts:
        return {}
    # Pre-filter so no task receives a whole language. Hashes are uniform, so the lowest fall well within this fraction.
    fractions = [
        value
        for lang, count in counts
        for value in (lang, (2 * samples_per_language + 64) / count)
    ]
    candidates = hashes.filter(
        F.col("draw") / 2.0**64 + 0.5
        <= F.create_map(*map(F.lit, fractions))[F.col("lang")]
    )
    sample_keys = top_k(candidates, ["lang"], ["draw"], samples_per_language).select(
        "lang", "draw"
    )
    start_pos = (
        F.greatest((F.length("text") - sample_chars) / 2, F.lit(0)).cast("int") + 1
    )
    sampled_df = valid_df.join(F.broadcast(sample_keys), ["lang", "draw"], "left_semi")
    samples = sampled_df.select(
        "lang", "draw", F.substring(valid_utf8_text(), start_pos, sample_chars)
    ).distinct()
    texts_by_lang = {lang: [] for lang, _ in counts}
    for lang, _, text in sorted(samples.collect()):
        texts_by_lang[lang].append(_normalize_text(text))
    return {
        lang: b" ".join([b"", *texts, b""]) for lang, texts in texts_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on the full ``text``.

    The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the second best (or over
    no dictionary, if there is only one language). Texts scoring below ``min_margin`` are marked as rejected
    but keep their prediction.

    Texts that are null or have no letters are labelled 'und', scored 0 and rejected, as are all texts if
    there are no dictionaries. Long texts are compressed in full, block by block. Ties go to the language
    listed first, with score 0. Duplicate rows get the same result. Existing output columns are
    overwritten, and empty input produces empty output.
    """
    languages = list(dictionaries)
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    @F.arrow_udf("lang string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        candidate_dicts = dictionaries_bc.value + [b""] * (len(languages) == 1)
        compressors = [_build_compressor(content) for content in candidate_dicts]
        for texts in batches:
            predictions = [UNDETERMINED] * len(texts)
            scores = np.zeros(len(texts))
            for i, text in enumerate(texts):
                if text.is_valid and languages:
                    sizes = _compressed_sizes(
                        b" " + _normalize_text(text.as_py()) + b" ", compressors
                    )
                    best_idx = min(range(len(languages)), key=sizes.__getitem__)
                    best_size = sizes.pop(best_idx)
                    predictions[i], scores[i] = languages[best_idx], max(
                        0.0, 1 - best_size / min(sizes)
                    )
            yield pa.StructArray.from_arrays(
                [pa.array(predictions, pa.string()), scores], ["lang", "score"]
            )

    temp_col = temp_column_name()
    text = valid_utf8_text()
    # Marked nondeterministic only to stop a downstream filter from compressing every text a second time.
    classified = docs.withColumn(
        temp_col,
        classify.asNondeterministic()(F.when(text.rlike(_LETTER_PATTERN), text)),
    )
    lang = F.col(temp_col).lang
    score = F.col(temp_col).score
    rejected = (lang == UNDETERMINED) | (score < min_margin)
    return classified.withColumns(
        {"lang_pred": lang, "score": score, "rejected": rejected}
    ).drop(temp_col)


def _compressed_sizes(
    data: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    blocks = [
        data[start : start + _BLOCK_BYTES]
        for start in range(0, len(data), _BLOCK_BYTES)
    ]
    return [
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a zstd compressor with ``content`` as its dictionary and minimal frame overhead."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=1 << 17,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
