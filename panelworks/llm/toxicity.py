"""Toxicity classification using a sentence-level SVM with a subsequence kernel and Nyström approximation.

The kernel between two sentences is the sum of the subsequence kernels of their distinct words, so toxic
words are detected even with inserted characters. Each sentence is scored both as a whole and by its
highest-scoring word, so benign words cannot dilute the score. One toxic sentence flags a document of any
length. Borderline sentences flag it if their combined margin exceeds a threshold calibrated on clean texts
of that length.

Subsequences can span spaces: any run of adjacent words that contains the letters of a toxic cue word in
order is also scored as a single word, and is merged if that scores higher.

Labels may be sentence-level or document-level. All sentences of a clean document are treated as clean.
The toxic sentences of a toxic document are inferred by multiple-instance learning: they are the ones that
the current model scores highest (Andrews, Tsochantaridis and Hofmann, 2002).
"""

from dataclasses import dataclass, field
from itertools import compress, cycle
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.executors import with_text_columns
from panelworks.llm.frames import broadcast_or_shuffle_join
from panelworks.llm.ragged import (
    WordSequences,
    run_start_mask,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    split_words,
    chunk_slices,
    segment_sums,
)
from panelworks.llm.spelling import FuzzyWordMatcher
from panelworks.llm.string_kernel import Landmarks, SubsequenceKernel
from panelworks.workspace import save

# Sentences and words that exceed these limits are split.
_SENTENCE_WORDS, _WORD_CHARACTERS = 24, 256
# Minimum number of consecutive single letters that are merged into one word.
_FUZZY_MATCH_LETTERS = 4
_LANDMARK_CHARACTERS = 32
_MAX_CACHED_WORDS = 500_000
_BLOCK_WORDS = 4096
_TOP_K_SENTENCES = 3
# Sentences of a toxic text are positive examples only above this margin, so a mislabelled text contributes none.
_SUSPECT_MARGIN = -0.25
# A cue word that exceeds this margin on its own is confirmed as toxic, along with its obfuscations.
_CONFIRMED_MARGIN = 0.5
# Number of different letters inserted at each position of a toxic word, to avoid overfitting to any one letter.
_OBFUSCATION_LETTERS = 16
_SAFE_MARGIN = -1.0
# A margin of 1 above or below the threshold gives a score of 0.98 or 0.02.
_STEEPNESS = 4.0
# Single-sentence threshold, independent of text length. A confirmed toxic word scores at least 0.73 against it.
_SENTENCE_THRESHOLD = _CONFIRMED_MARGIN / 2
_THRESHOLD_SLOPES = np.linspace(0, 0.5, 26)
# Floating-point summation order varies by batch; rounding makes scores reproducible.
_SCORE_DIGITS = 9
_STEM_LETTERS = range(3, 8)
# Minimum log-likelihood ratio for a stem to count as an indicator of toxicity.
_INFORMATIVE_STEM_THRESHOLD = 6.0


@dataclass(frozen=True)
class SentenceSVM:
    """Sentence classifier whose margin is ``bias`` plus each word's landmark similarities dotted with ``weights``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    speller: FuzzyWordMatcher = FuzzyWordMatcher()
    _memo: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def margins_of(self, similarities: np.ndarray) -> np.ndarray:
        return similarities @ self.weights + self.bias

    def worst_margins(self, texts: pa.StringArray) -> np.ndarray:
        """Return the top-k sentence margins of each text in descending order, padded with ``_SAFE_MARGIN``."""
        sentences, doc_indices = self._read(texts)
        margins, _, _ = self._judge(sentences)
        top_indices, ranks = _top_sentences_by_margin(margins, doc_indices)
        top_margins = np.full((len(texts), _TOP_K_SENTENCES), _SAFE_MARGIN)
        top_margins[doc_indices[top_indices], ranks] = margins[top_indices]
        return top_margins

    def worst_similarities(self, texts: pa.StringArray) -> list[pa.ListArray]:
        """Return the landmark similarities of each text's top-k sentences, ordered by descending margin."""
        sentences, doc_indices = self._read(texts)
        margins, starts, sizes = self._judge(sentences)
        top_indices, _ = _top_sentences_by_margin(margins, doc_indices)
        starts = starts[top_indices]
        sizes = sizes[top_indices]
        similarities = np.zeros((len(top_indices), len(self.weights)), np.float32)
        for chunk in chunk_slices(sizes, _BLOCK_WORDS):
            words = sentences.vocabulary.take(
                sentences.ids[concat_ranges(starts[chunk], sizes[chunk])]
            )
            similarities[chunk] = segment_sums(
                self.landmarks.matrix(words.to_pylist()), sizes_to_offsets(sizes[chunk])
            )
        rows = list_array(
            similarities.ravel(), np.arange(len(top_indices) + 1) * len(self.weights)
        )
        return [
            list_array(
                rows,
                sizes_to_offsets(
                    np.bincount(doc_indices[top_indices], minlength=len(texts))
                ),
            )
        ]

    def _read(self, texts: pa.StringArray) -> tuple[WordSequences, np.ndarray]:
        words, is_sentence_end = _tokenize_words(texts)
        return _group_into_sentences(self._rejoin(words), is_sentence_end)

    def _rejoin(self, words: WordSequences) -> WordSequences:
        """Merge fragments that spell a cue word and score higher when joined, padding with empty tokens."""
        starts, sizes = self.speller.runs(words)
        fragments = words.vocabulary.take(words.ids[concat_ranges(starts, sizes)])
        offsets = sizes_to_offsets(sizes)
        joined = pc.binary_join(list_array(fragments, offsets), "")
        joined_scores, fragment_scores = (
            self._shares(encoded.dictionary)[encoded.indices.to_numpy()]
            for encoded in (joined.dictionary_encode(), fragments.dictionary_encode())
        )
        candidates = np.flatnonzero(
            joined_scores > segment_sums(np.maximum(fragment_scores, 0), offsets)
        )
        # A fragment can belong to only one word, so keep the highest-scoring run in each overlapping group.
        previous_ends = np.maximum.accumulate(
            np.append(0, (starts + sizes)[candidates])
        )[:-1]
        overlap_groups = np.cumsum(starts[candidates] >= previous_ends)
        selected = candidates[
            np.lexsort((-joined_scores[candidates], overlap_groups))[
                run_start_mask(overlap_groups)
            ]
        ]
        ids = words.ids.copy()
        ids[concat_ranges(starts[selected], sizes[selected])] = len(words.vocabulary)
        ids[starts[selected]] = len(words.vocabulary) + 1 + np.arange(len(selected))
        distinct = pa.concat_arrays(
            [words.vocabulary, pa.array([""]), joined.take(selected)]
        ).dictionary_encode()
        return WordSequences(
            distinct.dictionary, distinct.indices.to_numpy()[ids], words.offsets
        )

    def _judge(
        self, sentences: WordSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the margin, start and size of each sentence or of its top word, whichever scores higher."""
        word_scores = self._shares(sentences.vocabulary)[sentences.ids]
        starts = sentences.offsets[:-1]
        sentence_ids = segment_ids(sentences.offsets)
        totals = segment_sums(word_scores, sentences.offsets)
        maxima = np.maximum.reduceat(word_scores, starts)
        max_indices = np.flatnonzero(word_scores == maxima[sentence_ids])
        use_top_word = maxima > totals
        starts = np.where(
            use_top_word, max_indices[run_start_mask(sentence_ids[max_indices])], starts
        )
        return (
            np.maximum(totals, maxima) + self.bias,
            starts,
            np.where(use_top_word, 1, np.diff(sentences.offsets)),
        )

    def _shares(self, vocabulary: pa.StringArray) -> np.ndarray:
        words = vocabulary.to_numpy(zero_copy_only=False)
        scores = np.array(list(map(self._memo.get, words)), np.float64)
        uncached = np.flatnonzero(np.isnan(scores))
        if len(uncached):
            scores[uncached] = np.concatenate(
                [
                    block @ self.weights
                    for block in self.landmarks.similarities(words[uncached])
                ]
            )
            if len(self._memo) > _MAX_CACHED_WORDS:
                self._memo.clear()
            uncached = uncached[
                pc.utf8_length(vocabulary).to_numpy()[uncached] <= _LANDMARK_CHARACTERS
            ]
            self._memo.update(zip(words[uncached], scores[uncached].tolist()))
        return scores


@dataclass(frozen=True)
class Border:
    """Length-dependent decision threshold: ``base`` plus ``slope`` for each doubling of the text's size in bytes.

    Longer texts are more likely to contain a benign word that resembles a toxic one. There is no data
    beyond the ``longest`` training example, so the threshold is capped at that length.
    """

    base: float = 0.0
    slope: float = 0.0
    longest: int = 0

    @classmethod
    def fit(
        cls, margins: np.ndarray, sizes: np.ndarray, false_alarms: float
    ) -> "Border":
        """Fit a quantile regression to clean-text ``margins``, targeting a false positive rate of ``false_alarms``."""
        log_sizes = np.log2(1 + sizes)
        lines = [
            (np.quantile(margins - slope * log_sizes, 1 - false_alarms), slope)
            for slope in _THRESHOLD_SLOPES
        ]

        def pinball_loss(line: tuple[float, float]) -> float:
            residuals = margins - line[0] - line[1] * log_sizes
            return np.maximum(
                (1 - false_alarms) * residuals, -false_alarms * residuals
            ).sum()

        return cls(*map(float, min(lines, key=pinball_loss)), int(sizes.max()))

    def at(self, sizes: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.base + self.slope * np.log2(1 + np.minimum(sizes, self.longest)), 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM (``machine``) and a threshold (``border``) for texts with no individually toxic sentence."""

    machine: SentenceSVM
    border: Border = Border()

    def score(self, texts: pa.StringArray) -> list[np.ndarray]:
        top_margins = self.machine.worst_margins(texts)
        thresholds = np.maximum(
            self.border.at(pc.binary_length(texts).to_numpy()), _SENTENCE_THRESHOLD
        )
        excess = np.maximum(
            top_margins[:, 0] - _SENTENCE_THRESHOLD,
            _text_margins(top_margins) - thresholds,
        )
        return [np.round(0.5 + 0.5 * np.tanh(_STEEPNESS / 2 * excess), _SCORE_DIGITS)]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_label: int = 4000
) -> DataFrame:
    """Sample up to ``per_label`` documents per label by id hash, with their full ``text`` and ``toxic`` label.

    Null ids and null labels are dropped. An id with multiple labels is toxic if any of them is, and an
    id with multiple texts keeps the first in sort order.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    toxic, clean = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_label)
        for label in (True, False)
    )
    sampled = broadcast_or_shuffle_join(
        docs.select("doc_id", "text"), toxic.union(clean), "doc_id", "inner"
    )
    return sampled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def fit_toxicity(
    examples: DataFrame,
    toxic_landmarks: int = 192,
    clean_landmarks: int = 128,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 2.0,
    passes: int = 2,
    false_alarms: float = 0.002,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``max_examples`` distinct rows of ``text`` and ``toxic``, such as a ``labelled_sample``.

    The landmarks are toxic cue words plus hard negatives, the most similar words in clean texts. In each
    pass, executors find the top-scoring sentences of every text. The SVM is then fitted on those from toxic
    texts, all those collected so far from clean texts, and cue words with an inserted character.

    The threshold is calibrated to a false positive rate of about ``false_alarms`` across text lengths, but
    an individually toxic sentence always flags its text. Duplicate and unlabelled rows are dropped. If no
    words distinguish the classes, the model gives all texts a low score.
    """
    labelled = (
        examples.selectExpr("text AS text", "boolean(toxic) AS toxic")
        .filter("toxic IS NOT NULL")
        .distinct()
    )
    with save(
        labelled.withColumn("text_id", F.xxhash64("text", "toxic")),
        toxic=F.count_if("toxic"),
    ) as sample:
        if sample.rows > max_examples:
            raise ValueError(
                f"{sample.rows} examples are more than max_examples; draw a sample or raise the bound"
            )
        with save(
            with_text_columns(
                sample.frame, _distinct_words, "words ARRAY<STRING>"
            ).drop("text")
        ) as tokenized:
            has_both_classes = 0 < sample.metrics["toxic"] < sample.rows
            cues = (
                _select_toxic_cues(
                    tokenized.frame,
                    sample.metrics["toxic"] / sample.rows,
                    toxic_landmarks,
                )
                if has_both_classes
                else []
            )
            if not cues:
                return ToxicityModel(
                    SentenceSVM(Landmarks([]), np.zeros(0), _SAFE_MARGIN)
                )
            hard_negatives = _select_hard_negatives(
                tokenized.frame.filter("NOT toxic"),
                Landmarks(cues, kernel),
                clean_landmarks,
            )

        landmarks = Landmarks(cues + hard_negatives, kernel)
        matcher = FuzzyWordMatcher(cues, kernel.max_skipped)
        svm = SentenceSVM(
            landmarks,
            np.repeat([1.0, 0.0], [len(cues), len(hard_negatives)]),
            _SAFE_MARGIN,
            matcher,
        )
        clean_features = np.zeros((0, len(landmarks.words)), np.float32)
        obfuscations = []
        for _ in range(max(passes, 1)):
            is_toxic, sizes, doc_indices, ranks, similarities = (
                _collect_top_sentence_features(sample.frame, svm)
            )
            is_positive = is_toxic[doc_indices] & (
                svm.margins_of(similarities) > _SUSPECT_MARGIN
            )
            toxic_features = np.concatenate(
                [similarities[is_positive], landmarks.matrix(obfuscations)]
            )
            clean_features = np.concatenate(
                [clean_features, similarities[~is_toxic[doc_indices]]]
            )
            svm = SentenceSVM(
                landmarks,
                *_fit_svm(toxic_features, clean_features, landmarks, cost),
                matcher,
            )
            obfuscations = _generate_obfuscations(cues, svm, clean_features)
    margins = np.full((sample.rows, _TOP_K_SENTENCES), _SAFE_MARGIN)
    margins[doc_indices, ranks] = svm.margins_of(similarities)
    return ToxicityModel(
        svm,
        Border.fit(_text_margins(margins[~is_toxic]), sizes[~is_toxic], false_alarms),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 based on the most toxic sentences in the full ``text``, without a shuffle.

    Texts that are null or have no letters get a low score. Every row is scored, and identical texts get the
    same score regardless of id. An existing ``score`` column is replaced; other columns pass through.
    """
    return with_text_columns(docs, model.score, "score DOUBLE")


def _select_toxic_cues(
    tokenized: DataFrame, toxic_fraction: float, count: int
) -> list[str]:
    """Select the words that most often have a toxic text's most informative stems. Stems pool rare word variants."""

    def extract_stems(word: Column) -> Column:
        padded = F.concat(word, F.lit(" "))
        return F.array(
            padded, *(F.substring(padded, 1, length) for length in _STEM_LETTERS)
        )

    def log_likelihood_ratio(label: Column, prior: float) -> Column:
        return F.zeroifnull(
            F.count_if(label) * (F.log(F.count_if(label) / F.count("*")) - log(prior))
        )

    toxic = F.col("toxic")
    stems = tokenized.select(
        toxic,
        F.explode(
            F.array_distinct(F.flatten(F.transform("words", extract_stems)))
        ).alias("stem"),
    )
    stem_stats = stems.groupBy("stem").agg(
        (
            log_likelihood_ratio(toxic, toxic_fraction)
            + log_likelihood_ratio(~toxic, 1 - toxic_fraction)
        ).alias("evidence"),
        F.avg(toxic.cast("int")).alias("share"),
    )
    with save(
        stem_stats.filter(F.col("share") > (1 + toxic_fraction) / 2),
        best=F.zeroifnull(F.max("evidence")),
    ) as toxic_stems:
        informative_stems = toxic_stems.frame.filter(
            F.col("evidence")
            >= min(_INFORMATIVE_STEM_THRESHOLD, toxic_stems.metrics["best"])
        )
        words = tokenized.filter(toxic).select(
            "text_id", F.explode("words").alias("word")
        )
        words = words.filter(F.length("word") <= _LANDMARK_CHARACTERS)
        matched = broadcast_or_shuffle_join(
            words.withColumn("stem", F.explode(extract_stems(F.col("word")))),
            informative_stems,
            "stem",
            "inner",
        )
        scored = matched.groupBy("text_id", "word").agg(
            F.max("evidence").alias("evidence")
        )
        window = Window.partitionBy("text_id").orderBy(
            F.desc("evidence"), F.xxhash64("text_id", "word")
        )
        top_words = scored.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= _TOP_K_SENTENCES
        )
        return _collect_top_words(
            top_words.groupBy("word").count(), F.col("count"), count
        )


def _select_hard_negatives(
    clean_docs: DataFrame, cues: Landmarks, count: int
) -> list[str]:
    """Select frequent words from clean texts that are similar to a cue word, excluding the cues themselves."""

    def max_similarity(words: pa.StringArray) -> list[np.ndarray]:
        return [
            np.concatenate(
                [block.max(axis=1) for block in cues.similarities(words.to_pylist())]
            )
        ]

    words = clean_docs.select(F.explode("words").alias("word")).groupBy("word").count()
    words = words.filter(
        (F.length("word") <= _LANDMARK_CHARACTERS) & ~F.col("word").isin(cues.words)
    )
    scored = with_text_columns(
        words.withColumn("text", F.col("word")), max_similarity, "likeness FLOAT"
    )
    return _collect_top_words(scored, F.col("likeness") * F.log1p("count"), count)


def _generate_obfuscations(
    cues: list[str], svm: SentenceSVM, clean_features: np.ndarray
) -> list[str]:
    """Generate variants of the cue words by inserting an underscore (confirmed cues) or a letter (suspected cues).

    A letter variant is dropped if a clean sentence is at least as similar to the cue. The variants also
    cover space-separated forms, which are merged before scoring.
    """
    margins = svm.margins_of(svm.landmarks.matrix(cues))
    confirmed_cues = compress(cues, margins > _CONFIRMED_MARGIN)
    obfuscations = [
        f"{word[:pos]}_{word[pos:]}"
        for word in confirmed_cues
        for pos in range(2, len(word), 2)
    ]
    letters = cycle(sorted(set("".join(cues))))
    for cue_index in np.flatnonzero(margins > _SUSPECT_MARGIN):
        word = cues[cue_index]
        variants = [
            word[:pos] + next(letters) + word[pos:]
            for pos in range(1, len(word))
            for _ in range(_OBFUSCATION_LETTERS)
        ]
        obfuscations += compress(
            variants,
            svm.landmarks.matrix(variants)[:, cue_index]
            > clean_features[:, cue_index].max(initial=0),
        )
    return obfuscations


def _collect_top_words(words: DataFrame, score: Column, count: int) -> list[str]:
    return [
        row.word for row in words.orderBy(score.desc(), "word").limit(count).collect()
    ]


def _collect_top_sentence_features(
    sample: DataFrame, svm: SentenceSVM
) -> tuple[np.ndarray, ...]:
    """Collect each text's label and byte size, and each top sentence's text index, rank and landmark similarities."""
    features = with_text_columns(
        sample, svm.worst_similarities, "sentences ARRAY<ARRAY<FLOAT>>"
    )
    features = (
        features.withColumn("size", F.zeroifnull(F.octet_length("text")))
        .drop("text")
        .toArrow()
        .sort_by("text_id")
    )
    counts = pc.list_value_length(features["sentences"]).to_numpy()
    similarities = (
        pc.list_flatten(features["sentences"], recursive=True)
        .to_numpy()
        .reshape(-1, len(svm.weights))
    )
    doc_indices = segment_ids(sizes_to_offsets(counts))
    ranks = concat_ranges(np.zeros_like(counts), counts)
    return (
        features["toxic"].to_numpy(),
        features["size"].to_numpy(),
        doc_indices,
        ranks,
        similarities,
    )


def _top_sentences_by_margin(
    margins: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of each text's top-k sentences by margin."""
    order = np.lexsort((-margins, doc_indices))
    ranks = np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
    return order[ranks < _TOP_K_SENTENCES], ranks[ranks < _TOP_K_SENTENCES]


def _text_margins(top_margins: np.ndarray) -> np.ndarray:
    """Return the sum of each text's positive margins, or its maximum margin if none is positive."""
    return np.maximum(top_margins, 0).sum(axis=1) + np.minimum(
        top_margins.max(axis=1), 0
    )


def _fit_svm(
    toxic: np.ndarray, clean: np.ndarray, landmarks: Landmarks, cost: float
) -> tuple[np.ndarray, float]:
    """Minimize half the squared L2 norm plus ``cost`` times the squared hinge loss using damped Newton steps."""
    whitening = landmarks.whitening().astype(np.float32)
    signed_features = np.ones(
        (len(toxic) + len(clean), whitening.shape[1] + 1), np.float32
    )
    signed_features[: len(toxic), :-1], signed_features[len(toxic) :, :-1] = (
        toxic @ whitening,
        clean @ whitening,
    )
    signed_features[len(toxic) :] *= -1

    def hinge_loss(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed_features @ weights.astype(np.float32), 0).astype(
            np.float64
        )

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + cost * np.square(hinge_loss(weights)).sum()

    weights = np.zeros(signed_features.shape[1])
    while True:
        losses = hinge_loss(weights)
        support = signed_features[losses > 0]
        gradient = weights - 2 * cost * (
            losses[losses > 0].astype(np.float32) @ support
        )
        step = np.linalg.solve(
            np.eye(len(weights)) + 2 * cost * (support.T @ support), gradient
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(next_weights) > objective(weights) * (1 - 1e-6):
            return whitening @ weights[:-1], float(weights[-1])
        weights = next_weights


def _tokenize_words(texts: pa.StringArray) -> tuple[WordSequences, np.ndarray]:
    """Tokenize texts into lowercase, letter-only words, and flag the words that end a sentence."""
    raw = split_words(texts)
    if pc.utf8_length(raw.vocabulary).to_numpy().max(initial=0) > _WORD_CHARACTERS:
        raw = split_words(
            pc.replace_substring_regex(
                texts, rf"[^ \t-\r]{{{_WORD_CHARACTERS}}}", r"\0 "
            )
        )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw.vocabulary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    is_sentence_end = pc.match_substring_regex(raw.vocabulary, r"[.!?。]$").to_numpy(
        zero_copy_only=False
    )[raw.ids]
    return (
        WordSequences(
            normalized.dictionary, normalized.indices.to_numpy()[raw.ids], raw.offsets
        ),
        is_sentence_end,
    )


def _group_into_sentences(
    words: WordSequences, is_sentence_end: np.ndarray
) -> tuple[WordSequences, np.ndarray]:
    """Return each sentence's distinct words and the index of the text it belongs to."""
    vocabulary = words.vocabulary
    ids = words.ids.copy()
    doc_indices = segment_ids(words.offsets)
    sizes = pc.utf8_length(vocabulary).to_numpy()[ids]

    run_starts = np.flatnonzero(run_start_mask(2 * doc_indices + (sizes == 1)))
    run_sizes = np.diff(run_starts, append=len(ids))
    is_spelled_out = (sizes[run_starts] == 1) & (run_sizes >= _FUZZY_MATCH_LETTERS)
    run_starts = run_starts[is_spelled_out]
    run_sizes = run_sizes[is_spelled_out]
    letter_indices = concat_ranges(run_starts, run_sizes)
    joined = pc.binary_join(
        list_array(vocabulary.take(ids[letter_indices]), sizes_to_offsets(run_sizes)),
        "",
    )
    is_word = sizes > 0
    is_word[letter_indices], is_word[run_starts] = False, True
    ids[run_starts] = len(vocabulary) + np.arange(len(run_starts))

    is_sentence_start = run_start_mask(doc_indices)
    is_sentence_start[1:] |= is_sentence_end[:-1]
    starts = np.flatnonzero(is_sentence_start)
    is_sentence_start[
        concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(ids)))
        % _SENTENCE_WORDS
        == 0
    ] = True
    keys = np.sort((np.cumsum(is_sentence_start) - 1 << 32 | ids)[is_word])
    keys = keys[run_start_mask(keys)]
    offsets = np.flatnonzero(run_start_mask(keys >> 32))
    sentences = WordSequences(
        pa.concat_arrays([vocabulary, joined]),
        keys & 0xFFFFFFFF,
        np.append(offsets, len(keys)),
    )
    return sentences, doc_indices[is_sentence_start][keys[offsets] >> 32]


def _distinct_words(texts: pa.StringArray) -> list[pa.ListArray]:
    sentences, doc_indices = _group_into_sentences(*_tokenize_words(texts))
    keys = np.sort(doc_indices[segment_ids(sentences.offsets)] << 32 | sentences.ids)
    keys = keys[run_start_mask(keys)]
    offsets = sizes_to_offsets(np.bincount(keys >> 32, minlength=len(texts)))
    return [list_array(sentences.vocabulary.take(keys & 0xFFFFFFFF), offsets)]
