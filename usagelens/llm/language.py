"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. A word's
likelihood is the sum over all its segmentations into pieces, found by the forward algorithm; a
text's is the product over its words. The piece probabilities are fitted to labelled texts by
expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from usagelens.llm.batches import small_batches
from usagelens.llm.lattice import NO_PIECE, Lattice, blocks
from usagelens.llm.store import written
from usagelens.llm.vocabulary import Vocabulary, shared
from usagelens.llm.workers import map_batches

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")  # letters only; texts are lower-cased before
WORD_SQL = r"\p{L}+"
UNKNOWN_PROBABILITY = 1e-9
TEXTS_PER_LANGUAGE = 500  # labelled texts per language used for fitting, about
FITTING_ROUNDS = 3
KEPT_CHARS = 2_000_000  # of the words whose scores a task remembers
CHARS_AT_ONCE = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities per language: one row per piece, one column per language."""

    languages: tuple[str, ...]
    pieces: np.ndarray
    vocabulary: Vocabulary


def sample_per_value(rows: DataFrame, by: str, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each value of ``by`` (all, if it has fewer), chosen by hash of ``key``.

    The number of distinct values is that of a label, so their counts fit on the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, bound / n))])
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col(by)] * (1 << 20))


def fit(labelled: DataFrame, vocabulary: Vocabulary, texts_per_language: int = TEXTS_PER_LANGUAGE,
        rounds: int = FITTING_ROUNDS) -> LanguageModel:
    """Fit piece probabilities to ``labelled`` (doc_id, text, lang).

    Rows without a text or language are ignored. Fitting uses about ``texts_per_language`` texts
    of each language, chosen by a hash of their id. Without labelled texts the model knows no
    language and leaves every text undetermined.
    """
    known = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    words = (sample_per_value(known, "lang", "doc_id", texts_per_language)
             .select("lang", F.explode(F.expr(
                 f"regexp_extract_all(lower(text), r'{WORD_SQL}', 0)")).alias("word"))
             .groupBy("lang", "word").count())
    words = written(words, "language_words")
    languages = tuple(sorted(r[0] for r in words.select("lang").distinct().collect()))
    size = len(vocabulary.surfaces) + 1
    pieces = np.full((size, len(languages)), 1.0 / size)
    for _ in range(rounds if languages else 0):
        model = LanguageModel(languages, pieces, vocabulary)
        counts = np.full(pieces.shape, 0.1)  # a little for pieces that a language never showed
        # At most one row per piece and language.
        for lang, piece, n in expected_counts(words, model).collect():
            counts[piece, languages.index(lang)] += n
        pieces = counts / counts.sum(axis=0)
        pieces[NO_PIECE] = UNKNOWN_PROBABILITY
    return LanguageModel(languages, pieces, vocabulary)


def expected_counts(words: DataFrame, model: LanguageModel) -> DataFrame:
    """How often each piece is expected in each language's words, over all segmentations."""
    column = {lang: i for i, lang in enumerate(model.languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, logs = np.zeros(model.pieces.shape), np.log(model.pieces)
        for batch in map(pa.RecordBatch.to_pandas, batches):
            for lang, rows in batch.groupby("lang"):
                todo, weights = rows["word"].tolist(), rows["count"].to_numpy(float)
                for block in blocks(todo):
                    lattice = Lattice(shared(model.vocabulary), block)
                    share = lattice.shares(logs[lattice.piece, column[lang]])
                    n, weights = weights[:len(block)], weights[len(block):]
                    word = np.searchsorted(lattice.starts, lattice.source, side="right") - 1
                    np.add.at(total[:, column[lang]], lattice.piece, share * n[word])
        piece, lang = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [model.languages[i] for i in lang],
                                          "piece": piece, "n": total[piece, lang]})

    return (map_batches(words, run, "lang string, piece bigint, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")))


class Scorer:
    """Finds the languages of texts, remembering the scores of words seen before."""

    def __init__(self, model: LanguageModel):
        self.names = np.array([*model.languages, UNDETERMINED], object)
        self.vocabulary = shared(model.vocabulary)
        self.logs = np.log(model.pieces)
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.known = np.zeros((0, len(self.names) - 1))
        self.chars = 0

    def learn(self, words: list[str]) -> None:
        """Score every word that is not known yet."""
        found = [self.known]
        for block in blocks(words):
            lattice = Lattice(self.vocabulary, block)
            found.append(lattice.forward(self.logs[lattice.piece])[lattice.ends])
        self.row.update(zip(words, range(len(self.row), len(self.row) + len(words)), strict=True))
        self.known = np.concatenate(found)
        self.chars += sum(map(len, words))

    def languages(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each text's language and the probability of that among the learned ones."""
        if self.chars > KEPT_CHARS:
            self.forget()
        words = [WORD.findall((t or "").lower()) for t in texts.to_pylist()]
        if len(self.names) == 1:
            return pa.array([UNDETERMINED] * len(words), pa.string()), pa.array([0.0] * len(words))
        self.learn(list(set().union(*words).difference(self.row)))
        total = np.array([self.known[np.fromiter(map(self.row.__getitem__, w), np.int64, len(w))]
                          .sum(axis=0) for w in words]).reshape(len(words), -1)
        letters = np.array([any(c.isalpha() for x in w for c in x) for w in words], bool)
        odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return (pa.array(self.names[np.where(letters, total.argmax(axis=1), -1)], pa.string()),
                pa.array(np.where(letters, 1 / odds, 0.0)))


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """The language of every whole text, from the text alone.

    Returns the column ``key``, ``lang_pred`` and ``score``, the probability of that language among the
    learned ones (0 to 1). A NULL text or one without a letter is ``und`` with score 0. Ties take
    the alphabetically first language. Rows and keys may repeat; each row has its own result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in small_batches(batches, CHARS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([batch.column(0), *scorer.languages(batch.column(1))],
                                             names=schema.names)

    rows = docs.select(key, docs["text"].cast("string").alias("whole_text"))
    schema = StructType([rows.schema[0], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return map_batches(rows, run, schema)


def relabel(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang`` set to the language of ``text``, without texts of no language.

    Both columns are strings; all others, whatever their names, stay as they are.
    """
    names = docs.columns
    text, lang = names.index("text"), names.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in small_batches(batches, CHARS_AT_ONCE, text):
            found = scorer.languages(batch.column(text))[0]
            columns = [found if i == lang else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(
                pc.not_equal(found, UNDETERMINED))

    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema])
    return map_batches(docs, run, schema)
