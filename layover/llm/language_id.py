"""Language identification using unigram models over a fixed, shared vocabulary of subword pieces.

Each language has its own probability for every piece. A text's likelihood is marginalised over all
segmentations, since any single segmentation would favour some languages over others. Pieces never
span spaces, so the likelihood factorises over words and is computed once for each distinct word
in a block. Training uses expectation-maximisation.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm import corpus
from layover.llm.lattice import PART_BYTES, build_trie, iter_lattices
from layover.llm.words import count_words, split_words, text_portions

VOCABULARY_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"
# Bounds the broadcast model size, which is 200 kB per language with the fixed vocabulary.
MAX_LANGUAGES = 512
# Probability mass spread uniformly over all pieces, so that no text has zero probability.
SMOOTHING = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: language labels, the piece trie and one row of probabilities per language."""

    languages: list[str]
    trie: Broadcast
    probabilities: Broadcast


def read_pieces(model_file: str) -> list[bytes]:
    """Read the lowercase SentencePiece pieces up to ``PART_BYTES`` long, plus all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {
        model.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in range(len(model))
        if not (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
        )
    }
    valid_pieces = {
        piece for piece in pieces if piece == piece.lower() and len(piece) <= PART_BYTES
    }
    return sorted(valid_pieces | {bytes([byte]) for byte in range(256)})


def fit_language_model(
    labelled_docs: DataFrame, model_file: str | None = None, iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities on the ``text`` of all rows that have a ``lang``.

    Rows with a null label or no words are ignored, and duplicate rows are counted each time.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    pieces = read_pieces(model_file or corpus.tokenizer_file(VOCABULARY_FILE))
    texts = labelled_docs.select(
        F.col("lang").cast("string").alias("label"), "text"
    ).dropna()
    counts = count_words(texts)
    labels = counts.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(row.label for row in labels)

    broadcast = labelled_docs.sparkSession.sparkContext.broadcast
    uniform = np.full((len(languages), len(pieces)), 1 / len(pieces))
    model = LanguageModel(languages, broadcast(build_trie(pieces)), broadcast(uniform))
    for _ in range(iterations):
        piece_counts = _expected_counts(counts, model)
        probabilities = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
            axis=1, keepdims=True
        ) + SMOOTHING * uniform
        model = LanguageModel(languages, model.trie, broadcast(probabilities))
    return model


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict the most likely ``lang`` of a full text, with a confidence ``score``.

    The score is the posterior under a uniform prior, using the mean log-likelihood per word. Using
    the sum would saturate at 1 for any long text, even one that is half in another language.

    Returns ``und`` and 0 for null texts, texts without letters, or a model with no languages. Ties
    go to the language that sorts first.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict(texts[part], model) for part in text_portions(texts)]
        )

    return predict(text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep documents whose language score exceeds ``min_score``, preserving all columns."""
    return docs.filter(predict_language(F.col("text"), model)["score"] > min_score)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 80% of the corpus."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = corpus.held_out(5)
    prediction = predict_language(
        F.col("text"), fit_language_model(docs.filter(~held_out))
    )
    return docs.select("doc_id", held_out, prediction.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def _expected_counts(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    def run_e_step(batches):
        totals = defaultdict(float)
        for batch in batches:
            for label in batch["label"].unique():
                language = model.languages.index(label.as_py())
                label_rows = batch.filter(pc.equal(batch["label"], label))
                for indices, lattice in iter_lattices(
                    label_rows["word"], *model.trie.value
                ):
                    totals[language] += lattice.expected_counts(
                        model.probabilities.value[language],
                        label_rows["count"].to_numpy()[indices],
                    )
        for language, total in totals.items():
            piece_ids = np.flatnonzero(total)
            yield pa.record_batch(
                [language * len(total) + piece_ids, total[piece_ids]], ["cell", "used"]
            )

    sparse_counts = (
        counts.mapInArrow(run_e_step, "cell long, used double")
        .groupBy("cell")
        .sum("used")
    )
    piece_counts = np.zeros_like(model.probabilities.value)
    np.put(piece_counts, *(column.to_numpy() for column in sparse_counts.toArrow()))
    return piece_counts


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    labels = np.array([*model.languages, UNDETERMINED], object)
    label_ids = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    rows_with_letters = pc.indices_nonzero(
        pc.match_substring_regex(texts, r"\p{L}")
    ).to_numpy()
    if len(rows_with_letters) and model.languages:
        log_likelihoods = _mean_log_likelihoods(texts, model)[:, rows_with_letters]
        label_ids[rows_with_letters] = log_likelihoods.argmax(axis=0)
        scores[rows_with_letters] = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=0)
        ).sum(axis=0)
    return pa.StructArray.from_arrays([labels[label_ids], scores], ["lang", "score"])


def _mean_log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    words = split_words(texts)
    word_scores = np.empty((len(model.languages), len(words.distinct)), np.float32)
    for indices, lattice in iter_lattices(words.distinct, *model.trie.value):
        word_scores[:, indices] = [
            lattice.log_likelihoods(probs) for probs in model.probabilities.value
        ]
    text_indices = words.texts()
    n_words = np.maximum(np.diff(words.bounds), 1)
    return np.array(
        [
            np.bincount(text_indices, scores[words.ids], len(texts)) / n_words
            for scores in word_scores
        ]
    )
