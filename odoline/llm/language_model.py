"""A word bigram model over a whole corpus, and the probability it gives every text.

The model's n-grams are spread over shards by their first word, each a
compact trie of quantised smoothed probabilities, so no machine ever holds
the whole model.  Texts don't travel to the shards.  Tasks read texts in
blocks and ask for the words and pairs of a block, each once:

1. a block sends the shards its words and pairs, with their counts in
   the texts to learn from; a shard it has nothing for gets nothing;
2. a shard adds the counts up, builds its trie, and answers each block,
   with one block's pairs unpacked at a time;
3. a block, now with the answers, gives each of its texts a score.

Probabilities are smoothed by absolute discounting: each pair that was seen
gives up a part of its count, and what a context gives up in all, the more the
more words follow it, goes to the next word's own frequency.

Contexts that are frequent everywhere, such as articles and the start of a
text, are cut into slices by the following word, so that no shard gets all
their pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import free_name, pieces, whole_text
from odoline.llm.elias_fano import BigramTrie, dequantise
from odoline.llm.token_counts import frequent_words
from odoline.llm.words import word_hashes

# Text in a block and behind a shard; a task holds arrays of some thirty times as much.
BLOCK_BYTES = 5 << 20
SHARD_BYTES = 8 << 20
SLICES = 64
FREQUENT_CONTEXTS = 64

#: What each pair that was seen gives up of its count.
DISCOUNT = 0.75

#: Stands for the end of a text among the hashes of its words.
END = np.uint64(0x243F6A8885A308D3)
ROW = "shard int, block bigint, texts boolean, content binary"


def _dump(*arrays: np.ndarray) -> bytes:
    """Arrays in few bytes: those of equal rank lie together, which compresses well."""
    parts = [(a.dtype.str, a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()) for a in arrays]
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(parts))


def _load(content: bytes) -> list[np.ndarray]:
    parts = pickle.loads(zstandard.ZstdDecompressor().decompress(content))
    sizes = [np.dtype(kind).itemsize for kind, _ in parts]
    return [
        np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
        for (kind, data), size in zip(parts, sizes, strict=True)
    ]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in turn, an end after each text, and the tokens of each text."""
    words, counts = word_hashes(texts)
    return np.insert(words, np.cumsum(counts), END), (counts + 1).astype(np.uint32)


def _pairs(numbers: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of following tokens in order (first word times ``n_words`` plus second), and each token's pair."""
    before = np.append(numbers[-1:], numbers[:-1]).astype(np.int64)  # a block ends with an end, as what comes before it did
    return np.unique(before * n_words + numbers, return_inverse=True)


def _questions(tokens: np.ndarray, lengths: np.ndarray, learned: np.ndarray, n_shards: int, frequent: np.ndarray):
    """What a block asks each shard, and what it keeps to read the answers by."""
    words, numbers = np.unique(tokens, return_inverse=True)
    pairs, pair_of = _pairs(numbers, len(words))
    taught = np.repeat(learned, lengths)
    counts = np.bincount(numbers, taught, len(words)).astype(np.uint32)
    pair_counts = np.bincount(pair_of, taught, len(pairs)).astype(np.uint32)
    first, second = np.divmod(pairs, len(words))

    # Contexts: each word, the frequent ones once for every slice of following words.
    n_slices = np.where(np.isin(words, frequent), SLICES, 1)
    begins = np.cumsum(n_slices) - n_slices
    word_of = np.repeat(np.arange(len(words)), n_slices)
    slice_of = np.arange(len(word_of)) - begins[word_of]
    following = words[second] >> np.uint64(32)
    context_of = begins[first] + ((following * n_slices[first].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    sizes = np.bincount(context_of, minlength=len(word_of)).astype(np.uint32)
    home = ((words >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)
    shards = ((home[word_of].astype(np.int64) + slice_of) % n_shards).astype(np.uint32)
    names = words[word_of] + slice_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    asked = {}
    order, pair_shards = np.argsort(shards, kind="stable"), shards[context_of]
    pair_order = np.argsort(pair_shards, kind="stable")
    cuts = np.searchsorted(shards[order], np.arange(n_shards + 1))
    pair_cuts = np.searchsorted(pair_shards[pair_order], np.arange(n_shards + 1))
    for s in range(n_shards):
        own, own_pairs = order[cuts[s] : cuts[s + 1]], pair_order[pair_cuts[s] : pair_cuts[s + 1]]
        if len(own):
            asked[s] = _dump(names[own], counts[word_of[own]], sizes[own], following[own_pairs].astype(np.uint32), pair_counts[own_pairs])
    return asked, (numbers.astype(np.uint32), n_slices.astype(np.uint8), shards, sizes)


def _ask(batches: Iterator[pa.RecordBatch], n_shards: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for the shards and one with the texts' tokens, for each block of a partition."""
    held: list[pa.RecordBatch] = []
    size = 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        tokens, lengths = _tokens(rows["text_in"].combine_chunks())
        learned = np.array(rows["learned_in"].to_pylist(), np.float64)
        asked, kept = _questions(tokens, lengths, learned, n_shards, frequent)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema.remove(rows.schema.get_field_index("text_in"))) as writer:
            writer.write_table(rows.drop_columns("text_in"))
        texts = _dump(lengths, *kept, np.frombuffer(sink.getvalue(), np.uint8))
        name = xxhash.xxh3_64_intdigest(texts) >> 1
        shards = [*asked, name % n_shards]
        is_texts = [False] * len(asked) + [True]
        return pa.RecordBatch.from_arrays(
            [pa.array(shards, pa.int32()), pa.array([name] * len(shards)), pa.array(is_texts), pa.array([*asked.values(), texts])],
            names=["shard", "block", "texts", "content"],
        )

    for batch in batches:
        for piece in pieces(batch, "text_in"):
            held.append(piece)
            size += piece.column("text_in").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
    if held:
        yield block()


class _Sums:
    """Counts by 64-bit key, added up as they come, so that no more than twice the distinct keys are held."""

    def __init__(self):
        self.keys, self.counts, self.waiting, self.n_waiting = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(1 << 18, len(self.keys)):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """All distinct keys in order, and their sums."""
        if self.waiting:
            keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
            counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
            self.counts = np.add.reduceat(counts[order], first, dtype=np.int64) if len(keys) else counts
            self.keys, self.waiting, self.n_waiting = keys[first], [], 0
        return self.keys, self.counts


def _answer(rows: pa.Table) -> pa.Table:
    """One shard: learn from what blocks sent, then answer each of them; texts pass through.

    Messages stay packed but for the one at hand.
    """
    asking = rows.filter(pa.compute.invert(rows["texts"]))
    messages = lambda: (_load(content.as_py()) for content in asking["content"])
    sums = _Sums()
    for names, counts, *_ in messages():
        sums.add(names, counts)
    contexts, totals = sums.settle()
    sums = _Sums()
    for names, _, sizes, following, pair_counts in messages():
        seen = pair_counts > 0
        owner = np.repeat(np.searchsorted(contexts, names).astype(np.uint64), sizes)[seen]
        sums.add((owner << np.uint64(32)) | following[seen], pair_counts[seen])
    pairs, together = sums.settle()
    owner = (pairs >> np.uint64(32)).astype(np.int64)
    followers = np.bincount(owner, minlength=len(contexts))
    trie = BigramTrie(contexts, followers, pairs & np.uint64(0xFFFFFFFF), (together - DISCOUNT) / totals[owner])
    del sums, pairs, together, owner
    answers = []
    for names, _, sizes, following, _ in messages():
        codes, context = trie.find(np.repeat(names, sizes), following), np.searchsorted(contexts, names)
        answers.append(_dump(totals[context], followers[context], codes, np.array([trie.least])))
    answered = asking.set_column(3, "content", pa.array(answers, pa.binary()))
    return pa.concat_tables([answered, rows.filter(rows["texts"])])


def _score(rows: pa.Table, columns: list[str], figures: tuple[int, int, int]) -> pa.Table:
    """One block: put the shards' answers in place and add up each text's log probabilities."""
    by_shard = sorted(rows.filter(pa.compute.invert(rows["texts"])).select(["shard", "content"]).to_pylist(), key=lambda r: r["shard"])
    answers = [_load(r["content"]) for r in by_shard]
    lengths, numbers, n_slices, shards, sizes, table = _load(rows.filter(rows["texts"])["content"][0].as_py())
    n_learned, n_known_words, n_once = figures
    totals, followers = np.empty(len(shards), np.int64), np.empty(len(shards), np.int64)
    seen_before = np.empty(int(sizes.sum()))
    by_shard = np.argsort(shards, kind="stable")
    totals[by_shard] = np.concatenate([a[0] for a in answers])
    followers[by_shard] = np.concatenate([a[1] for a in answers])
    seen_before[np.argsort(np.repeat(shards, sizes), kind="stable")] = np.concatenate([dequantise(a[2], a[3][0]) for a in answers])

    steps = n_slices.astype(np.int64)
    first_slice = np.cumsum(steps) - steps
    word_count = totals[first_slice]
    given_up = DISCOUNT * np.add.reduceat(followers, first_slice) / np.maximum(1, word_count)
    count = word_count[numbers]
    _, pair_of = _pairs(numbers, len(n_slices))
    unseen = (n_once + 1) / (n_learned + 2)
    alone = np.where(count > 0, (1 - unseen) * count / max(1, n_learned), unseen)
    previous = np.append(numbers[-1:], numbers[:-1])
    mixed = np.where(word_count[previous] > 0, seen_before[pair_of] + given_up[previous] * alone, alone)
    begins = np.cumsum(lengths, dtype=np.int64) - lengths
    total = lambda values: np.add.reduceat(values, begins)
    docs = pa.ipc.open_stream(table.tobytes()).read_all()
    return docs.drop_columns("learned_in").select(columns).append_column("n_tokens", pa.array(lengths, pa.int64())).append_column(
        "n_known", pa.array(total((count > 0).astype(np.int64)))
    ).append_column("train_tokens", pa.array(np.full(len(lengths), n_learned, np.int64))).append_column(
        "base_score", pa.array(total(np.log10((count + 1) / (n_learned + n_known_words + 1))))
    ).append_column("score", pa.array(total(np.log10(mixed))))


def _word_figures(rows: DataFrame) -> tuple[int, int, int]:
    """How many tokens the texts to learn from have, how many different ones, and how many of these once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text_in"):
                words, counts = np.unique(_tokens(piece.column("text_in"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    words = rows.where("learned_in").select("text_in").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = words.agg(F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1)).first()
    return tuple(int(x or 0) for x in found)


def score_texts(docs: DataFrame, learned: str, column: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The columns of ``docs`` but the text, with n_tokens, n_known, train_tokens, base_score and score.

    Texts whose boolean column ``learned`` is true teach the model; all are
    scored.  Tokens are lower-cased words and an end, so a NULL or empty text
    has one.  ``score`` is the model's log10 probability of the text,
    ``base_score`` that of single words with one added to each count.  Words
    that no learned text has share the probability that Good and Turing
    leave for them.  Columns called like the new ones are replaced.
    """
    new = {"n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double"}
    kept = [c for c in docs.columns if c != column and c.lower() not in new]
    text = whole_text(column)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_shards = max(1, -(-size // shard_bytes))
    frequent = np.append(word_hashes(pa.array(frequent_words(docs, FREQUENT_CONTEXTS, column), pa.string()))[0], END)

    taught = F.coalesce(F.col(f"`{learned}`"), F.lit(False))
    if clashes := {c for c in kept if c.lower() in ("text_in", "learned_in")}:
        # The two working columns give way to columns of the caller's that are called like them.
        moved = {c: free_name([*docs.columns, *new], f"own_{c}") for c in clashes}
        back = {new_name: c for c, new_name in moved.items()}
        return score_texts(docs.withColumnsRenamed(moved), moved.get(learned, learned), column, shard_bytes).withColumnsRenamed(back)
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], taught.alias("learned_in"), text.alias("text_in"))
    figures = _word_figures(rows)
    asked = rows.mapInArrow(lambda batches: _ask(batches, n_shards, frequent), ROW)
    answered = asked.groupBy("shard").applyInArrow(_answer, ROW)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    schema = ", ".join([*fields, *(f"{n} {t}" for n, t in new.items())])
    return answered.groupBy("block").applyInArrow(lambda table: _score(table, kept, figures), schema)
