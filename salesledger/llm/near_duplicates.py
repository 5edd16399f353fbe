"""Exact n-gram Jaccard join with adaptive multi-match prefixes.

Texts with the same shingles form one class from the start. Shingles are
ordered from rare to frequent. Two similar classes must share ``k`` shingles
among the first ones of both, if each looks at ``k`` - 1 more than the shortest
prefix that has to meet. Every class picks its ``k`` by the estimated cost of
the candidates that its prefix brings.

The steps, each written to the shared work folder:

1. Count in how many classes each shingle occurs, and keep of each class the
   shingles that others have too. Most classes keep too few to have a partner.
2. Link classes over common prefix shingles to neighbourhoods. No pair of
   similar classes crosses a neighbourhood.
3. Compare all members of a neighbourhood with its most central one.
4. Compare the members that did not match it with all others, two blocks at a time.
5. Join the links to components.

A group of near copies thus costs one comparison for most members, and no step
lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.components import connected_components, stored
from salesledger.llm.shingles import mixed, shingle_set
from salesledger.session import work_folder

#: A shingle in more than this share of the classes counts as common everywhere; its holders are not listed.
COMMON_SHARE = 1 / 256
COMMON_LEVEL = np.uint64(255)
MOST_MATCHES = 8
#: What a block holds at most: so many classes, and so many shingles.
BLOCK_MEMBERS, BLOCK_SHINGLES = 4000, 4_000_000
U64, U32 = np.dtype("<u8"), np.dtype("<u4")


def classes_in(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, object, np.ndarray]]:
    """(class number, id, shingles) of each row. The class is a 64-bit hash of the whole set; 0 has no words."""
    for key, text in zip(batch.column(0), batch.column(1), strict=True):
        shingles = shingle_set(text.as_py(), width)
        yield (xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1 if len(shingles) else 0), key.as_py(), shingles


def _memberships(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, class, n_shingles), with the shingles that are frequent among a batch's classes on its first row."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], {}
            for number, key, shingles in classes_in(batch, width):
                rows.append((key, number, len(shingles)))
                held[number] = shingles
            if rows:
                values, counts = np.unique(np.concatenate(list(held.values())), return_counts=True)
                often = counts >= max(4, len(held) * COMMON_SHARE / 2)
                lists = [[*zip(values[often].view(np.int64).tolist(), counts[often].tolist(), strict=True)]]
                keys, numbers, sizes = zip(*rows, strict=True)
                frequent = [[{"shingle": s, "n": n} for s, n in lists[0]]] + [None] * (len(rows) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.column(0).type), pa.array(numbers, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(frequent, pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())])))],
                    ["doc_id", "class", "n_shingles", "frequent"])

    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {id_type}, class bigint, n_shingles bigint, frequent array<struct<shingle:bigint,n:bigint>>")


def _packed(columns: dict[str, list], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) for c, t in types.items()], list(types))


POSTING = {"bucket": pa.int32(), "classes": pa.binary(), "sizes": pa.binary(), "holders": pa.binary(), "shingles": pa.binary()}
CODES = {"bucket": pa.int32(), "classes": pa.binary(), "codes": pa.binary()}
CLASS = {"class": pa.int64(), "n": pa.int64(), "matches": pa.int32(), "prefix": pa.list_(pa.int64()), "codes": pa.binary()}


def _postings(docs: DataFrame, width: int, buckets: int, common: np.ndarray) -> DataFrame:
    """Each batch's shingles and their holders, dealt by shingle in one packed row per bucket.

    Common shingles are dealt by holder instead: their rank is known, and no bucket has to take all holders.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = {number: shingles for number, _, shingles in classes_in(batch, width) if number}
            if not held:
                continue
            classes = np.fromiter(held, U64, len(held))
            sizes = np.array([len(s) for s in held.values()], U32)
            holders = np.repeat(np.arange(len(held), dtype=U32), sizes)
            shingles = np.concatenate(list(held.values()))
            known = np.isin(shingles, common)
            bucket = (shingles % np.uint64(buckets)).astype(np.int32)
            bucket[known] = (mixed(classes)[holders[known]] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable").astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
            del known, bucket
            rows = {name: [] for name in POSTING}
            for b in range(buckets):
                mine = order[ends[b] : ends[b + 1]]
                if len(mine):
                    used, local = np.unique(holders[mine], return_inverse=True)
                    rows["bucket"].append(b)
                    rows["classes"].append(classes[used].tobytes())
                    rows["sizes"].append(sizes[used].tobytes())
                    rows["holders"].append(local.astype("<u2" if len(used) <= 65_536 else U32).tobytes())
                    rows["shingles"].append((shingles[mine] >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
            yield _packed(rows, POSTING)

    return docs.select("doc_id", "text").mapInArrow(
        deal, "bucket int, classes binary, sizes binary, holders binary, shingles binary")


def _shared_codes(buckets: int, common: np.ndarray):
    """Of one bucket's shingles, those with several holders, dealt by holder.

    A code holds the frequency level in its top byte and the shingle below, so
    codes sort from rare to frequent. Level 0 carries the size of the class.
    """
    common = np.unique(common >> np.uint64(16))

    def count(table: pa.Table) -> pa.Table:
        classes, shingles, sizes = [], [], []
        for row in table.to_pylist():
            own = np.frombuffer(row["classes"], U64)
            six = np.frombuffer(row["shingles"], np.uint8).reshape(-1, 6)
            wide = np.zeros((len(six), 8), np.uint8)
            wide[:, :6] = six
            narrow = len(row["holders"]) == 2 * len(six)
            classes.append(own[np.frombuffer(row["holders"], "<u2" if narrow else U32)])
            shingles.append(wide.reshape(-1).view(U64))
            sizes.append(np.stack([own, np.frombuffer(row["sizes"], U32).astype(U64)]))
        holder, shingle = np.concatenate(classes), np.concatenate(shingles)
        order = np.argsort(shingle, kind="stable")
        holder, shingle = holder[order], shingle[order]
        known = np.isin(shingle, common)
        same = np.concatenate([[False], shingle[1:] == shingle[:-1], [False]])
        keep = same[1:] | same[:-1] | known
        holder, shingle, known = holder[keep], shingle[keep], known[keep]
        order = np.lexsort((holder, shingle))
        holder, shingle, known = holder[order], shingle[order], known[order]
        new = np.ones(len(holder), bool)
        new[1:] = (holder[1:] != holder[:-1]) | (shingle[1:] != shingle[:-1])
        holder, shingle, known = holder[new], shingle[new], known[new]
        _, place, counts = np.unique(shingle, return_inverse=True, return_counts=True)
        counts = counts[place]
        level = np.where(known, COMMON_LEVEL, np.minimum(254, 8 * np.log2(np.maximum(counts, 1))).astype(U64))
        several = known | (counts > 1)
        codes = (level << np.uint64(56) | shingle)[several]
        size_of = np.concatenate(sizes, axis=1)
        size_of = size_of[:, np.isin(size_of[0], holder[several])]
        holder, codes = np.concatenate([holder[several], size_of[0]]), np.concatenate([codes, size_of[1]])
        target = mixed(holder) % np.uint64(buckets)
        order = np.argsort(target, kind="stable")
        ends = np.searchsorted(target[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = {name: [] for name in CODES}
        for b in np.flatnonzero(np.diff(ends)):
            mine = order[ends[b] : ends[b + 1]]
            rows["bucket"].append(int(b))
            rows["classes"].append(holder[mine].tobytes())
            rows["codes"].append(codes[mine].tobytes())
        return pa.Table.from_batches([_packed(rows, CODES)])

    return count


def choose_prefix(codes: np.ndarray, size: int, percent: int) -> tuple[int, int]:
    """(matches, length): how many shared shingles to ask for, and how many codes to look at for that.

    The cost of a prefix is the holders that its shingles list plus the
    candidates left to verify, fewer when more matches are asked for. No more
    are asked for than the least that the document shares with a partner.
    """
    least = -(-percent * size // 100)
    shortest = len(codes) - least + 1
    holders = np.cumsum(2.0 ** ((codes >> np.uint64(56)).astype(float) / 8))
    best = None
    for matches in range(1, min(MOST_MATCHES, least) + 1):
        length = min(shortest + matches - 1, len(codes))
        cost = holders[length - 1] * (1 + size / 16 / matches)
        if best is None or cost < best[0]:
            best = (cost, matches, length)
    return best[1:]


def _candidates(percent: int):
    """Classes that share enough shingles with others to have a partner, with their prefixes."""
    def gather(table: pa.Table) -> pa.Table:
        holder = np.concatenate([np.frombuffer(v.as_py(), U64) for v in table["classes"]])
        codes = np.concatenate([np.frombuffer(v.as_py(), U64) for v in table["codes"]])
        order = np.lexsort((codes, holder))
        holder, codes = holder[order], codes[order]
        rows = {name: [] for name in CLASS}
        starts = np.flatnonzero(np.concatenate([[True], holder[1:] != holder[:-1]]))
        for start, end in zip(starts, [*starts[1:], len(holder)], strict=True):
            size = int(codes[start])
            shared = np.unique(codes[start:end])[1:]
            if 100 * len(shared) >= percent * size:
                matches, length = choose_prefix(shared, size, percent)
                rows["class"].append(int(holder[start]))
                rows["n"].append(size)
                rows["matches"].append(matches)
                rows["prefix"].append(shared[:length].view(np.int64))
                rows["codes"].append(shared.tobytes())
        return pa.Table.from_batches([_packed(rows, CLASS)])

    return gather


def similar(common, size, other, percent: int):
    return 100 * common >= percent * (size + other - common)


def _match_center(percent: int):
    def match(codes: pa.Array, sizes: pa.Array, centers: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for own, size, center, other in zip(codes, sizes, centers, others, strict=True):
            both = np.concatenate([np.frombuffer(own.as_buffer(), U64), np.frombuffer(center.as_buffer(), U64)])
            found.append(similar(len(both) - len(np.unique(both)), size.as_py(), other.as_py(), percent))
        return pa.array(found, pa.bool_())

    return F.arrow_udf(match, "boolean")


def block_links(rows: list[dict], columns: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Links between two blocks of members, or within one that is given twice; each pair is compared once.

    Only members of ``rows`` that do not match the centre ask. Links that join nothing new are left out.
    """
    within = rows is columns
    columns = sorted(columns, key=lambda m: m["linked"])
    asking = [m for m in (columns if within else rows) if not m["linked"]]
    codes = [np.frombuffer(m["codes"], U64) for m in columns]
    lists = []
    for held in ([c[: m["length"]] for c, m in zip(codes, columns, strict=True)], codes):
        values, place = np.concatenate(held), np.repeat(np.arange(len(held), dtype=np.int32), [len(h) for h in held])
        order = np.argsort(values, kind="stable")
        lists.append((values[order], place[order]))
    sizes, matches = np.array([m["n"] for m in columns]), np.array([m["matches"] for m in columns])
    center = next((m["class"] for m in columns if m["linked"]), None)
    leader = {m["class"]: center if m["linked"] else m["class"] for m in [*asking, *columns]}

    def lead(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def shared(values: np.ndarray, listed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        low, high = np.searchsorted(listed[0], values), np.searchsorted(listed[0], values, side="right")
        hits = [listed[1][a:b] for a, b in zip(low, high, strict=True)]
        return np.bincount(np.concatenate(hits), minlength=len(columns))

    for i, member in enumerate(asking):
        own = np.frombuffer(member["codes"], U64)
        near = shared(own[: member["length"]], lists[0]) >= np.minimum(matches, member["matches"])
        if within:
            near[: i + 1] = False
        if near.any():
            common = shared(own, lists[1])
            for j in np.flatnonzero(near & similar(common, member["n"], sizes, percent)):
                other = columns[j]["class"]
                if lead(member["class"]) != lead(other):
                    leader[lead(member["class"])] = lead(other)
                    yield member["class"], other


def _compare_blocks(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        pairs: dict[tuple, dict[int, list[dict]]] = {}
        for member in table.to_pylist():
            pair = (member["hood"], member["row"], member["column"])
            pairs.setdefault(pair, {}).setdefault(member["block"], []).append(member)
        links = [link for (_, row, column), blocks in pairs.items() if row in blocks and column in blocks
                 for link in block_links(blocks[row], blocks[column], percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def deal_pairs(matched: DataFrame) -> DataFrame:
    """Members of neighbourhoods in which some do not match the centre, once for each pair of blocks they are in.

    Members that match the centre and those that do not have blocks of their own, and no pair has two blocks of
    the former. So a pair holds two blocks at most, however large the neighbourhood. One that fits a block is one.
    """
    def blocks(which: Column) -> Column:
        """How many blocks the members fill, as a fraction."""
        return F.greatest(F.count_if(which) / BLOCK_MEMBERS, F.sum(F.when(which, F.col("n")).otherwise(0)) / BLOCK_SHINGLES)

    sizes = matched.groupBy("hood").agg(
        blocks(F.lit(True)).alias("filled"), F.ceil(blocks(~F.col("linked"))).cast("int").alias("asking"),
        F.ceil(blocks(F.col("linked"))).cast("int").alias("others")).where("asking > 0")
    first = F.when(F.col("filled") <= 1, 0).otherwise(F.col("asking"))
    place = F.xxhash64("class")
    mine = F.when(F.col("linked"), first + F.pmod(place, "others")).otherwise(F.pmod(place, "asking")).cast("int")
    last = F.when(F.col("linked") | (F.col("filled") <= 1), F.col("asking")).otherwise(F.col("asking") + F.col("others")) - 1
    return (
        matched.join(sizes, "hood").withColumn("block", mine).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .select("hood", "filled", "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"),
                "class", "n", "matches", F.size("prefix").alias("length"), "codes", "linked")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs(doc_id, text)``, one row per row of ``docs``.

    Texts link when their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest doc_id that links reach. Shingles are compared by 64-bit hashes.

    Null and wordless texts have no shingles and link with nothing. Rows that share an id are rows of their own
    that link by their texts. Other columns are ignored; no rows give none.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    rows = stored(_memberships(docs, width), folder, "rows")
    sizes = rows.where("class <> 0").groupBy("class").agg(F.first("n_shingles").alias("n"))
    count, total = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    often = rows.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.n").alias("n"))
    common = np.array([r[0] for r in often.where(F.col("n") > max(64, count * COMMON_SHARE / 2)).select("shingle").collect()],
                      np.int64).view(U64)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // 4_000_000)
    shared = _postings(docs, width, buckets, common).groupBy("bucket").applyInArrow(
        _shared_codes(buckets, common), "bucket int, classes binary, codes binary")
    classes = stored(shared.groupBy("bucket").applyInArrow(
        _candidates(percent), "class bigint, n bigint, matches int, prefix array<bigint>, codes binary"), folder, "classes")

    holders = classes.select("class", F.explode("prefix").alias("code"))
    first = holders.groupBy("code").agg(F.min("class").alias("first"))
    near = holders.join(first, "code").where("class <> first").select(F.col("class").alias("a"), F.col("first").alias("b"))
    hoods = connected_components(near.distinct()).select(F.col("node").alias("class"), F.col("component").alias("hood"))
    members = stored(classes.join(hoods, "class"), folder, "members")

    rarest = F.struct((F.col("n") - F.octet_length("codes") / 8) / F.col("n"), "class")
    centers = members.groupBy("hood").agg(F.min_by("class", rarest).alias("center"))
    center = centers.join(members.select(
        F.col("class").alias("center"), F.col("codes").alias("center_codes"), F.col("n").alias("center_n")), "center")
    matched = stored(members.join(center, "hood").withColumn(
        "linked", _match_center(percent)("codes", "n", "center_codes", "center_n")).drop("center_codes", "center_n"),
        folder, "matched")

    task = F.when(F.col("filled") > 1 / 8, F.xxhash64("hood", "row", "column")).otherwise(F.pmod(F.xxhash64("hood"), F.lit(buckets)))
    links = deal_pairs(matched).withColumn("task", task).groupBy("task").applyInArrow(
        _compare_blocks(percent), "a bigint, b bigint")
    stars = matched.where("linked AND class <> center").select(F.col("class").alias("a"), F.col("center").alias("b"))
    joined = connected_components(stored(stars.union(links), folder, "links"))

    named = rows.join(joined, rows["class"] == joined["node"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("class") != 0, F.coalesce("component", "class")).alias("component"))
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
