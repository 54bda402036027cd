"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a zstandard raw-content dictionary, which is simply sample text in that language. Texts are
lowercased and compressed in short chunks, since a long text would otherwise compress against its own history and
gain little from the dictionary.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import with_struct_fields

UNDETERMINED = "und"

# Cap the number of languages because the dictionaries are collected to the driver and broadcast.
MAX_LANGUAGES = 256

_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 3
_LETTER = r"\p{L}"


def fit_dictionaries(
    docs: DataFrame,
    sample_docs: int = 512,
    sample_chars: int = 512,
    lang_col: str = "lang",
    text_col: str = "text",
) -> dict[str, bytes]:
    """Build a dictionary per language from the middle `sample_chars` characters of up to `sample_docs` texts.

    Samples the distinct excerpts with the smallest hashes, so duplicates count once and results are deterministic.
    Rows with a null label or no letter in their excerpt are skipped. Returns an empty dict if no rows remain.
    """
    text = F.col(text_col).cast("string")
    start = F.greatest((F.length(text) - sample_chars) / 2, F.lit(0)).cast("int") + 1
    excerpts = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        text.substr(start, F.lit(sample_chars)).alias("excerpt"),
    ).filter(F.col("lang").isNotNull() & F.col("excerpt").rlike(_LETTER))
    hashed = excerpts.withColumn("draw", F.xxhash64("excerpt") / 2.0**64 + 0.5)
    counts = (
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has more than {MAX_LANGUAGES} values, so it can hardly name languages"
        )
    if not counts:
        return {}
    # Pre-filter to hashes that could plausibly be sampled, so the shuffle stays small even for large languages.
    cutoffs = F.create_map(
        *[
            F.lit(part)
            for lang, n in counts
            for part in (lang, (2 * sample_docs + 50) / n)
        ]
    )
    samples = (
        hashed.filter(F.col("draw") <= cutoffs[F.col("lang")])
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")),
        )
        .filter(F.col("place") <= sample_docs)
        .groupBy("lang")
        .agg(
            F.expr(
                r"array_join(array_sort(collect_list(struct(place, excerpt))).excerpt, '\n')"
            )
        )
    )
    return {lang: sample.lower().encode() for lang, sample in samples.collect()}


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` and `rejected` columns.

    `lang_pred` is the language whose dictionary compresses the full text best, with ties broken by name. `score` is
    the fraction of bytes saved relative to the runner-up, from 0 to 1. With only one language, the baseline is
    compression without a dictionary. A text is `rejected` if its score is below `min_margin`. Texts that are null
    or have no letters are rejected as `UNDETERMINED` with a score of 0, as are all texts if `dictionaries` is empty.
    Only the text column is read.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(broadcast_dicts.value)
        for texts in batches:
            predictions = (classifier.classify(text.as_py()) for text in texts)
            yield pa.array(
                {
                    "lang_pred": lang,
                    "score": score,
                    "rejected": lang == UNDETERMINED or score < min_margin,
                }
                for lang, score in predictions
            )

    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return with_struct_fields(
        docs, identify.asNondeterministic()(F.col(text_col).cast("string"))
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = list(dictionaries)
        self._compressors = [
            _build_compressor(sample) for sample in dictionaries.values()
        ]
        self._unaided = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        self._find_letter = regex.compile(_LETTER).search

    def classify(self, text: str | None) -> tuple[str, float]:
        if not self._languages or not self._find_letter(text or ""):
            return UNDETERMINED, 0.0
        data = text.lower().encode()
        chunks = [
            data[start : start + _CHUNK_BYTES]
            for start in range(0, len(data), _CHUNK_BYTES)
        ]

        def compressed_size(compressor):
            return sum(map(len, map(compressor.compress, chunks)))

        (best_size, language), *others = sorted(
            zip(map(compressed_size, self._compressors), self._languages)
        )
        baseline_size = others[0][0] if others else compressed_size(self._unaided)
        return language, max(1 - best_size / baseline_size, 0.0)


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with search settings independent of sample size, so compressed sizes are comparable."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
