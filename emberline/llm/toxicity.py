"""Toxicity classification by compression distance: flag windows that compress better with a toxic dictionary.

Two zstandard dictionaries are trained on labelled documents. Most of a toxic document is ordinary prose, so the
toxic dictionary is trained on the windows that distinguish toxic documents, and the ordinary dictionary on the
windows of non-toxic documents. A window is one word with its boundaries; in longer windows, the few bytes saved on
an insult are lost in the noise from neighbouring words. Individual inflections of an insult may be too rare to be
significant, so stems are scored as well.

Every window of a text is compressed with both dictionaries, the windows whose relative compression gain reaches each
of ``COMPRESSION_GAIN_THRESHOLDS`` are counted, and a logistic calibration converts the counts into a probability. The
calibration is cross-fitted: no document is scored with dictionaries that were trained on it. The passages of a long
text are also scored individually, so that a toxic paragraph is not diluted by the rest.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, length, pmod, xxhash64

from emberline.llm.columnar import (
    WorkerCache,
    to_binary_array,
    get_bytes_and_offsets,
    flat_map_texts,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    concat_ranges,
)
from emberline.llm.frames import bounded_sample, stage
from emberline.llm.saved import load_model_metadata, saving

COMPRESSION_GAIN_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7)
REJECT_THRESHOLD = 0.7
NUM_FOLDS = 3
WINDOW_BYTES = 24
# Evidence is counted in chunks of this many words. Two consecutive chunks form a passage.
WORDS_PER_CHUNK = 128
MAX_DICTIONARY_BYTES = 120_000
# A term is a word or a stem. A stem is a word prefix of one of these lengths, followed by a marker.
STEM_CHARS, STEM_MARK = (4, 6, 8), "*"
# Minimum log-likelihood ratio against the base rate for a term to count as indicative of toxic documents.
MIN_EVIDENCE = 6.0

# zstandard stores very short input uncompressed. Compressible padding forces it to search for matches.
_PADDING = bytes(24)
_NON_WORD_PATTERN = re.compile(r"\W+")
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


def _words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lower-case words. Leading or trailing punctuation produces an empty token."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    return pc.ascii_split_whitespace(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )


def _split_into_windows(word: str) -> list[bytes]:
    """Pad the word with spaces and split it into overlapping windows if it is long, as in scripts without spaces."""
    padded = (
        f" {word if word.isalnum() else _NON_WORD_PATTERN.sub(' ', word)} ".encode()
    )
    stride = WINDOW_BYTES // 2
    return [
        padded[start : start + WINDOW_BYTES]
        for start in range(0, max(len(padded) - stride, 1), stride)
    ]


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    # Use fixed parameters and no entropy tables, so that two dictionaries differ only in their content.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=19,
        hash_log=18,
        chain_log=19,
        search_log=6,
        min_match=4,
        strategy=zstandard.STRATEGY_BTLAZY2,
    )
    # Append padding because the last bytes of a dictionary are not indexed.
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + b"\1" * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


def _train_dictionary(words: np.ndarray, counts: np.ndarray) -> bytes:
    """Build dictionary content from sample windows, falling back to zstandard's trainer if they do not all fit.

    The most frequent words come last, where back-references are cheapest to encode.
    """
    samples = [
        f" {word} ".encode() for word in words[np.argsort(counts, kind="stable")]
    ]
    if sum(map(len, samples)) <= MAX_DICTIONARY_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        MAX_DICTIONARY_BYTES, samples, k=64, d=6
    ).as_bytes()


class EvidenceCounts(NamedTuple):
    """Per-chunk word counts for a batch of texts: all words, and the words that reach each threshold.

    ``before`` holds the cumulative counts before each chunk, and ``first_stretches`` the chunk offsets of the texts.
    """

    before: np.ndarray
    first_stretches: np.ndarray

    def by_text(self) -> np.ndarray:
        """Return the total counts for each text."""
        return np.diff(self.before[self.first_stretches], axis=0)

    def by_passage(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts for each passage and the number of passages in each text."""
        num_passages = np.maximum(np.diff(self.first_stretches) - 1, 1)
        start = concat_ranges(self.first_stretches[:-1], num_passages)
        stop = np.minimum(start + 2, np.repeat(self.first_stretches[1:], num_passages))
        return self.before[stop] - self.before[start], num_passages


@dataclass(frozen=True)
class DictionaryPair:
    """The contents of the toxic and the ordinary zstandard dictionary."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, terms: np.ndarray, ordinary_freq: np.ndarray, toxic_freq: np.ndarray
    ) -> Self:
        """Build both dictionaries from each term's document frequency in ordinary and in toxic documents.

        A word is toxic if it is indicative of toxic documents, or if one of its stems is and the word itself occurs
        in at least as many toxic documents as ordinary ones.
        """
        is_word = np.array([not term.endswith(STEM_MARK) for term in terms], bool)
        total_freq = np.maximum(ordinary_freq + toxic_freq, 1)
        # Words that occur once are collected for toxic documents only, so including them would inflate the base rate.
        is_recurring = is_word & (total_freq > 1)
        toxic_rate = (toxic_freq[is_recurring].sum() + 1) / (
            total_freq[is_recurring].sum() + 2
        )
        log_likelihood_ratio = sum(
            count * np.log(np.maximum(count, 1) / (total_freq * rate))
            for count, rate in (
                (toxic_freq, toxic_rate),
                (ordinary_freq, 1 - toxic_rate),
            )
        )
        is_indicative = (
            (log_likelihood_ratio >= MIN_EVIDENCE)
            & (toxic_freq >= 2 * ordinary_freq)
            & (toxic_freq > total_freq * toxic_rate)
        )
        is_toxic = is_indicative & is_word
        toxic_stems = set(terms[is_indicative & ~is_word])
        for i in np.flatnonzero(is_word & (toxic_freq >= np.maximum(ordinary_freq, 1))):
            is_toxic[i] |= any(
                terms[i][:stem_length] + STEM_MARK in toxic_stems
                for stem_length in STEM_CHARS
            )
        is_ordinary = is_word & ~is_toxic & (ordinary_freq > 0)
        return cls(
            _train_dictionary(terms[is_toxic], toxic_freq[is_toxic]),
            _train_dictionary(terms[is_ordinary], ordinary_freq[is_ordinary]),
        )

    def savings(self, words: list[str]) -> Iterator[float]:
        """Yield each word's largest relative compression gain from the toxic dictionary across its windows."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        overhead = len(compress_toxic(_PADDING + b" " + _PADDING)) - 1
        for word in words:
            max_gain = 0.0
            for window in _split_into_windows(word):
                padded = _PADDING + window + _PADDING
                toxic_size = len(compress_toxic(padded))
                ordinary_size = len(compress_ordinary(padded))
                if toxic_size < ordinary_size:
                    max_gain = max(
                        max_gain,
                        (ordinary_size - toxic_size) / max(ordinary_size - overhead, 1),
                    )
            yield max_gain

    def evidence(self, texts: pa.Array, cache: WorkerCache) -> EvidenceCounts:
        """Count all words, and the words that reach each compression gain threshold, in each chunk of the texts."""

        def compute_gain_bins(uncached_words: list[str]) -> pa.Array:
            bins = np.searchsorted(
                (0, *COMPRESSION_GAIN_THRESHOLDS),
                list(self.savings(uncached_words)),
                side="right",
            )
            return pa.array(
                np.where(list(map(bool, uncached_words)), bins, 0), pa.uint8()
            )

        words = _words(texts)
        gain_bins = cache.get(words.flatten(), compute_gain_bins).to_numpy()
        lengths = words.value_lengths().to_numpy()
        num_bins = len(COMPRESSION_GAIN_THRESHOLDS) + 2
        chunk_offsets = lengths_to_offsets(lengths // WORDS_PER_CHUNK + 1)
        cells = (
            concat_ranges(chunk_offsets[:-1] * WORDS_PER_CHUNK, lengths)
            // WORDS_PER_CHUNK
            + 1
        ) * num_bins + gain_bins
        histogram = np.bincount(
            cells, minlength=(chunk_offsets[-1] + 1) * num_bins
        ).reshape(-1, num_bins)
        return EvidenceCounts(
            histogram[:, :0:-1].cumsum(axis=1)[:, ::-1].cumsum(axis=0), chunk_offsets
        )


def _build_design_matrix(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _fit_logistic_regression(
    design: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.03
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probs = _sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + l2_penalty * np.eye(
            len(weights)
        )
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probs - targets) + l2_penalty * weights
        )
    return weights


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights for the intercept, text length and each threshold, with a prior that texts without evidence are clean.

    A flagged word must never count against toxicity, so thresholds with a negative weight are dropped one at a time.
    """
    prior_examples = np.zeros((8, evidence.shape[1]))
    prior_examples[4:, 0] = (1, 10, 100, 10_000)
    design = _build_design_matrix(np.vstack([evidence, prior_examples]))
    targets = np.r_[labels, np.zeros(len(prior_examples))]
    while (weights := _fit_logistic_regression(design, targets))[2:].min() < 0:
        design[:, 2 + weights[2:].argmin()] = 0
    return weights


def _count_terms(cells: pa.Array, texts: pa.Array) -> list[pa.RecordBatch]:
    """Count the texts that contain each term, per cell (a combination of fold and label)."""

    def deduplicate_terms(row_indices: pa.Array, terms: pa.Array) -> pa.Table:
        return (
            pa.table({"row": row_indices, "term": terms})
            .group_by(["row", "term"], use_threads=False)
            .aggregate([])
        )

    tokens = _words(texts)
    term_tables = [
        words := deduplicate_terms(pc.list_parent_indices(tokens), tokens.flatten())
    ]
    for stem_length in STEM_CHARS:
        long_words = words.filter(
            pc.greater_equal(pc.utf8_length(words["term"]), stem_length)
        )
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(long_words["term"], 0, stem_length), STEM_MARK, ""
        )
        term_tables.append(deduplicate_terms(long_words["row"], stems))
    terms = pa.concat_tables(term_tables)
    terms_by_cell = pa.table(
        {"term": terms["term"], "cell": pc.take(cells, terms["row"])}
    )
    term_counts = terms_by_cell.group_by(["term", "cell"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return term_counts.rename_columns({"count_all": "texts"}).to_batches()


def _compute_document_frequencies(
    examples_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all recurring terms and all words in toxic documents, with their document frequencies by fold and label."""
    texts_df = examples_df.selectExpr("int(2 * fold + toxic) AS cell", "text")
    cell_aggs = [
        expr(f"sum(if(cell = {cell}, texts, 0))") for cell in range(2 * NUM_FOLDS)
    ]
    term_counts = (
        flat_map_texts(texts_df, _count_terms, "term string, cell int, texts bigint")
        .filter(length("term").between(1, 4 * WINDOW_BYTES))
        .groupBy("term")
        .agg(
            F.sum("texts").alias("total"),
            expr("any(cell % 2 = 1) AS in_toxic"),
            array(*cell_aggs).alias("cells"),
        )
        .filter(
            (col("total") > 1) | (col("in_toxic") & ~col("term").endswith(STEM_MARK))
        )
        .toArrow()
        .sort_by([("total", "descending"), ("term", "ascending")])
    )
    return term_counts["term"].to_numpy(), pc.list_flatten(
        term_counts["cells"]
    ).to_numpy().reshape(-1, NUM_FOLDS, 2)


def _compute_out_of_fold_evidence(
    examples_df: DataFrame, fold_dictionaries: Sequence[DictionaryPair]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's evidence counts and label, using the dictionaries trained with its fold held out."""
    caches = [WorkerCache() for _ in fold_dictionaries]

    def featurize_fold(fold: int) -> DataFrame:
        def count_evidence(texts: pa.Array) -> pa.Array:
            counts = fold_dictionaries[fold].evidence(texts, caches[fold]).by_text()
            return to_list_array(
                counts.ravel(), np.arange(len(texts) + 1) * counts.shape[1]
            )

        return examples_df.filter(col("fold") == fold).select(
            map_texts("text", count_evidence, "array<bigint>"), "toxic"
        )

    evidence_df = featurize_fold(0)
    for fold in range(1, NUM_FOLDS):
        evidence_df = evidence_df.union(featurize_fold(fold))
    evidence, labels = evidence_df.toArrow().columns
    return (
        pc.list_flatten(evidence)
        .to_numpy()
        .reshape(-1, len(COMPRESSION_GAIN_THRESHOLDS) + 1),
        labels.to_numpy(),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: two dictionaries of at most ``MAX_DICTIONARY_BYTES`` each, and the calibration weights."""

    dictionaries: DictionaryPair
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 12_000
    ) -> Self:
        """Train on ``docs_df(doc_id, text)`` and up to ``max_examples`` rows of ``labels_df(doc_id, toxic)``.

        ``max_examples`` also bounds the labels that are broadcast and the counts collected to the driver. Null labels
        are ignored. Identical texts are deduplicated and labelled toxic if any duplicate is. Training needs a few
        dozen toxic examples to be useful; with none, every text gets a low score.
        """
        valid_labels_df = labels_df.select("doc_id", col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        examples_df = stage(
            docs_df.select("doc_id", "text")
            .join(
                broadcast(
                    stage(bounded_sample(valid_labels_df, "doc_id", max_examples))
                ),
                "doc_id",
            )
            .groupBy(sanitize_text("text").alias("text"))
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("fold", pmod(xxhash64("text"), NUM_FOLDS))
        )
        terms, counts = _compute_document_frequencies(examples_df)
        total_counts = counts.sum(axis=1)
        fold_dictionaries = [
            DictionaryPair.train(terms, *(total_counts - counts[:, fold]).T)
            for fold in range(NUM_FOLDS)
        ]
        return cls(
            DictionaryPair.train(terms, *total_counts.T),
            _calibrate(
                *_compute_out_of_fold_evidence(examples_df, fold_dictionaries)
            ).round(8),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based only on its full content. Null scores as empty, so clean."""
        cache = WorkerCache()
        return map_texts(
            text,
            lambda texts: self._probabilities(self.dictionaries.evidence(texts, cache)),
            "double",
        )

    def drop_toxic(
        self, docs_df: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns and duplicate rows."""
        return docs_df.filter(self.score("text") < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later corpora can be scored consistently and without labels."""
        with saving(spark, path, "toxicity_model") as metadata:
            metadata["dictionaries"] = [
                self.dictionaries.toxic.hex(),
                self.dictionaries.ordinary.hex(),
            ]
            metadata["weights"] = self.weights.tolist()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        metadata = load_model_metadata(spark, path, "toxicity_model")
        return cls(
            DictionaryPair(*map(bytes.fromhex, metadata["dictionaries"])),
            np.array(metadata["weights"]),
        )

    def _probabilities(self, evidence: EvidenceCounts) -> pa.Array:
        """Compute probabilities from the larger of the full-text odds and the highest passage odds.

        Passage odds are divided by the number of passages to correct for multiple comparisons.
        """
        passage_counts, num_passages = evidence.by_passage()
        text_logits, passage_logits = (
            (_build_design_matrix(counts) * self.weights).sum(axis=1)
            for counts in (evidence.by_text(), passage_counts)
        )
        max_passage_logits = np.maximum.reduceat(
            passage_logits, lengths_to_offsets(num_passages)[:-1]
        ) - np.log(num_passages)
        return pa.array(_sigmoid(np.maximum(text_logits, max_passage_logits)))
