"""Document quality classifier: attention-based multiple-instance learning.

A document is a bag of passages, and only the whole document has a label.  Every passage is
encoded from how its text is built: letter cases, digits, punctuation, symbols, word lengths and
repetition.  A gated attention network weighs the passages, and the weighted sum of their codes
gives the document's score.  The weights are learned from the document labels alone.

The model is small and fits on the driver.  Scoring runs over whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words per passage, bytes encoded at a time, and byte classes whose shares are measured.
PASSAGE_WORDS = 64
ENCODED_AT_ONCE = 1 << 22
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"()-", b"!?",
           b"#*$%&@^~=+", b"|<>{}[]\\/_`", b" \t\r\f\v", b"\n", bytes(range(128, 256))]
FEATURES = len(CLASSES) + 5

_CLASS_OF = np.full(256, len(CLASSES), dtype=np.uint8)
for _number, _members in enumerate(CLASSES):
    _CLASS_OF[list(_members)] = _number
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\f\v"))
_POWERS = np.power(np.uint64(1_000_003), np.arange(64, dtype=np.uint64))


@dataclass
class QualityModel:
    """Weights of the network, with the mean and spread that features are scaled by."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 of the bags that begin at ``starts``."""
        return _forward(self.weights, (passages - self.mean) / self.spread, starts)["score"]


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of some texts, and where each text's passages begin.

    A text without words is one passage with all features zero.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    space = _SPACE[data]
    word_starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    lengths = np.flatnonzero(~space & np.r_[space[1:], True]) - word_starts + 1
    first_word = np.searchsorted(word_starts, text_starts)
    n_words = np.diff(np.r_[first_word, len(word_starts)])
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    bag_starts = np.r_[0, np.cumsum(n_passages)[:-1]]
    owner = np.repeat(np.arange(len(texts)), n_passages)
    first = first_word[owner] + (np.arange(len(owner)) - bag_starts[owner]) * PASSAGE_WORDS
    filled = n_words[owner] > 0
    features = np.zeros((len(owner), FEATURES), dtype=np.float32)
    if filled.any():
        begins, from_word = word_starts[first[filled]], first[filled]
        # Between a text's last passage and the next text's first word lies white space of the next text.
        ends = np.minimum(np.r_[begins[1:], len(data)], np.r_[text_starts[1:], len(data)][owner[filled]])
        cuts = np.r_[np.column_stack([begins, ends]).ravel(), len(data)]
        slots = np.repeat(np.arange(2 * len(begins)), np.diff(cuts)).astype(np.int64) * (len(CLASSES) + 1)
        classes = _CLASS_OF[data[begins[0]:]]
        counts = np.bincount(slots + classes, minlength=2 * len(begins) * (len(CLASSES) + 1)).reshape(-1, len(CLASSES) + 1)[::2]
        shares = counts / counts.sum(axis=1, keepdims=True)

        within = np.minimum(np.arange(len(data)) - np.repeat(np.r_[0, word_starts], np.diff(np.r_[0, word_starts, len(data)])), 63)
        hashes = np.add.reduceat(np.where(space, 0, data).astype(np.uint64) * _POWERS[within], word_starts)
        words = np.diff(np.r_[from_word, len(word_starts)])
        mean = lambda values: np.add.reduceat(values.astype(np.float64), from_word) / words
        place = np.arange(len(hashes)) - np.repeat(first_word, n_words)
        repeats = lambda step: np.r_[np.zeros(min(step, len(hashes)), dtype=bool), hashes[step:] == hashes[:-step]] & (place >= step)
        single = (lengths == 1) & np.isin(data[word_starts], list(b"|#*-="))
        features[filled] = np.column_stack([shares[:, :len(CLASSES)], mean(lengths) / 10, mean(lengths > 20),
                                            mean(repeats(1)), mean(repeats(2)), mean(single)])
    return features, bag_starts


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 2500, rounds: int = 200, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn the model from at most ``max_labelled`` labelled documents.

    Labels are 0 or 1; others and NULL are ignored, as are labels without a document.  If more
    documents are labelled, those with the smallest hash of their id are taken, so reruns agree.
    Only texts and labels are used.  Without any label every score is one half.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("id", F.lit(seed)), "id", "label").limit(max_labelled))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(chosen, "id")
            .mapInPandas(_encoded_bags, "id long, label int, passages binary").collect())
    rows.sort(key=lambda r: (r.id, r.label, r.passages))
    if not rows:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), _initial(seed, zero=True))
    bags = [np.frombuffer(r.passages, dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    x, starts = np.concatenate(bags).astype(np.float64), np.cumsum([0] + [len(b) for b in bags[:-1]])
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    return QualityModel(mean, spread, _trained((x - mean) / spread, starts, np.array([r.label for r in rows]), rounds, seed))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: id column and ``score``, near 1 for good quality.

    Whole texts are scored, a NULL text like an empty one.  Repeated rows get equal scores.
    Other columns are ignored.
    """
    return docs.select(F.col(id_col), _scores(docs, model)(F.col(text_col).cast("binary")).alias("score"))


def keep_quality(docs: DataFrame, model: QualityModel, least_score: float, text_col: str = "text") -> DataFrame:
    """``docs``, with all columns, without the documents that score below ``least_score``."""
    return docs.where(_scores(docs, model)(F.col(text_col).cast("binary")) >= least_score)


def _scores(docs: DataFrame, model: QualityModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([shared.value.score(*_bags(part)) for part in _parts(texts)] or [np.empty(0)]))

    return scores


def _bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``encode``, but a long text is encoded in slices of whole passages, to bound memory."""
    if len(texts) > 1:
        return encode(texts)
    return np.concatenate([encode([part])[0] for part in _slices(texts[0])]), np.zeros(1, dtype=np.int64)


def _slices(text: bytes) -> Iterator[bytes]:
    begin, reach = 0, ENCODED_AT_ONCE
    while len(text) - begin > reach:
        space = _SPACE[np.frombuffer(text, np.uint8, reach, begin)]
        starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
        whole = max(len(starts) - 1, 0) // PASSAGE_WORDS * PASSAGE_WORDS
        if whole:
            yield text[begin:begin + starts[whole]]
            begin, reach = begin + int(starts[whole]), ENCODED_AT_ONCE
        else:  # very long words or blanks: look further
            reach *= 2
    yield text[begin:]


def _parts(texts: pd.Series) -> Iterator[list[bytes]]:
    """Lists of texts of a few megabytes each, so that memory does not follow the batch."""
    part, size = [], 0
    for text in texts:
        text = text or b""
        if size + len(text) > ENCODED_AT_ONCE and part:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _encoded_bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["passages"] = [_bags([text or b""])[0].tobytes() for text in batch["text"]]
        yield batch[["id", "label", "passages"]]


def _initial(seed: int, zero: bool = False, hidden: int = 16, gate: int = 8) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = {"code": (FEATURES, hidden), "code_0": (hidden,), "value": (hidden, gate), "gate": (hidden, gate),
              "attend": (gate,), "out": (hidden,), "out_0": ()}
    return {k: np.zeros(s) if zero or k.endswith("_0") else random.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()}


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(np.r_[starts, len(x)])
    code = np.tanh(x @ w["code"] + w["code_0"])
    value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
    strength = np.exp((value * gate) @ w["attend"])
    attention = strength / np.repeat(np.add.reduceat(strength, starts), sizes)
    bag = np.add.reduceat(code * attention[:, None], starts)
    return {"code": code, "value": value, "gate": gate, "attention": attention, "bag": bag, "sizes": sizes,
            "score": _sigmoid(bag @ w["out"] + w["out_0"])}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _trained(x: np.ndarray, starts: np.ndarray, labels: np.ndarray, rounds: int, seed: int) -> dict[str, np.ndarray]:
    """Minimise the cross-entropy of the labels by Adam over all bags at once."""
    w = _initial(seed)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        f = _forward(w, x, starts)
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["out"], f["sizes"], axis=0)
        worth = (f["code"] * to_bag).sum(axis=1)
        average = np.repeat(np.add.reduceat(worth * f["attention"], starts), f["sizes"])
        to_logit = (f["attention"] * (worth - average))[:, None]
        to_value = to_logit * w["attend"] * f["gate"] * (1 - f["value"] ** 2)
        to_gate = to_logit * w["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
        to_code = to_bag * f["attention"][:, None] + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_code *= 1 - f["code"] ** 2
        slopes = {"code": x.T @ to_code, "code_0": to_code.sum(axis=0), "value": f["code"].T @ to_value,
                  "gate": f["code"].T @ to_gate, "attend": (f["value"] * f["gate"] * to_logit).sum(axis=0),
                  "out": f["bag"].T @ error, "out_0": error.sum()}
        for k in w:
            slope = slopes[k] + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            w[k] = w[k] - 0.02 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return w
