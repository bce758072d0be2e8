"""Secret scanning: high-recall regexes find candidate credentials, and a random forest filters out false positives.

The classifier is a Spark ML random forest, trained on labelled findings and applied in the JVM. Scans need no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.llm.columnar import sanitize_text, to_python_list, text_cuts
from emberline.llm.frames import bounded_sample, stage
from emberline.llm.saved import load_model_metadata, saving
from emberline.llm.secrets.findings import (
    CODE_WORDS,
    PREFILTER_PATTERN,
    Finding,
    Lexicon,
    extract_features,
    find_candidates,
)

MAX_DICTIONARY_WORDS = 20_000


def _build_dictionary(findings_df: DataFrame) -> list[str]:
    """Return ``CODE_WORDS`` plus the most frequent words around the findings. Real secrets rarely contain such words."""
    words = regexp_extract_all(
        lower(concat_ws(" ", "before", "after")), lit("[a-z]{4,}"), 0
    )
    word_counts_df = (
        findings_df.select(explode(words).alias("word")).groupBy("word").count()
    )
    return [
        *CODE_WORDS,
        *(
            row.word
            for row in word_counts_df.orderBy(desc("count"), "word").take(
                MAX_DICTIONARY_WORDS
            )
        ),
    ]


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest and the dictionary used to extract features from candidates."""

    forest: RandomForestClassificationModel
    words: list[str]

    @classmethod
    def fit(
        cls,
        findings_df: DataFrame,
        max_examples: int = 50_000,
        num_trees: int = 40,
        max_depth: int = 10,
    ) -> Self:
        """Train on up to ``max_examples`` labelled findings ``(candidate, before, after, path, is_secret)``.

        Rows without a candidate or a label are ignored, and other nulls are treated as empty strings. Both classes
        must be present.
        """
        text_cols = (sanitize_text(name).alias(name) for name in Finding._fields)
        label = col("is_secret").cast("double").alias("label")
        labelled_df = findings_df.where(
            "candidate <> '' AND is_secret IS NOT NULL"
        ).select(*text_cols, label)
        examples_df = stage(bounded_sample(labelled_df, "candidate", max_examples))
        if examples_df.agg(F.min("label") < F.max("label")).first()[0] is not True:
            raise ValueError(
                "Training needs findings that are secrets and findings that are not."
            )
        words = _build_dictionary(examples_df)

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(words)
            for batch in batches:
                rows = map(
                    Finding, *(to_python_list(batch[name]) for name in Finding._fields)
                )
                yield pa.record_batch(
                    {
                        "features": [extract_features(row, lexicon) for row in rows],
                        "label": batch["label"],
                    }
                )

        train_df = stage(
            examples_df.mapInArrow(featurize, "features array<double>, label double")
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        return cls(
            classifier.fit(
                train_df.withColumn("features", array_to_vector("features"))
            ),
            words,
        )

    def candidates(self, docs_df: DataFrame, path_col: str | None = None) -> DataFrame:
        """Return every candidate in ``docs_df(doc_id, text)`` as ``(doc_id, start, end, kind, candidate, score)``.

        ``path_col`` names a column with each text's file path or origin. Offsets are in code points, ``end`` is
        exclusive, and ``score`` is the predicted probability of a real secret. Texts are not truncated. Null texts and
        paths are treated as empty, duplicate rows produce duplicate candidates, and other columns are ignored.
        """
        input_df = docs_df.select(
            "doc_id",
            sanitize_text("text").alias("text"),
            sanitize_text(path_col or lit("")).alias("path"),
        )
        candidate_fields = StructType.fromDDL(
            "start int, end int, kind string, candidate string, features array<double>"
        )
        schema = StructType([input_df.schema["doc_id"], *candidate_fields])
        words = self.words
        arrow_schema = to_arrow_schema(schema)

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(words)
            for batch in batches:
                batch = batch.filter(
                    pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
                )
                for row_slice in text_cuts(batch["text"]):
                    rows = [
                        (
                            doc["doc_id"],
                            start,
                            start + len(hit.candidate),
                            hit.kind,
                            hit.candidate,
                            extract_features(hit, lexicon),
                        )
                        for doc in batch[row_slice].to_pylist()
                        for start, hit in find_candidates(doc["text"], doc["path"])
                    ]
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(arrow_schema))
                    )

        features_df = input_df.mapInArrow(scan_batches, schema)
        scored_df = self.forest.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        return scored_df.select(
            *schema.names[:-1], vector_to_array("probability")[1].alias("score")
        )

    def secrets(
        self, docs_df: DataFrame, path_col: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return the :meth:`candidates` that score at least ``threshold``."""
        return self.candidates(docs_df, path_col).where(col("score") >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the random forest and the dictionary to a new directory."""
        with saving(spark, path, "secret_scanner") as metadata:
            self.forest.save(f"{path}/trees")
            metadata["words"] = self.words

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scanner written by :meth:`save`."""
        words = load_model_metadata(spark, path, "secret_scanner")["words"]
        return cls(RandomForestClassificationModel.load(f"{path}/trees"), words)
