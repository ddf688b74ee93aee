"""Match URLs against any number of allow and block rules, using a sorted hash index that executors memory-map."""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.sources.files import child_names
from roadtoll.sources.scratch import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class UrlIndex:
    """Names of the index segment files distributed to every executor."""

    segment_names: tuple[str, ...]


def build_url_index(
    rules: DataFrame, folder: str | None = None, keys_per_segment: int = 1_000_000
) -> UrlIndex:
    """Write an index of the (`host`, `path`, `verdict`) rules to a new `folder` or scratch space, and open it.

    The index has one entry per rule, keyed by host plus path, and one per host, listing the lengths of its paths.
    Entries are range-partitioned and sorted by the xxHash64 of their key, and each partition becomes an Arrow segment.

    Null paths are treated as empty. Extra columns are ignored, as are rules that lack a host or an `ALLOW` or
    `BLOCK` verdict. When rules share a key, `BLOCK` takes precedence.
    """
    spark = rules.sparkSession
    folder = folder or scratch_folder(spark, "url-index")
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_entries = rules.select(
        F.concat(host, path).alias("key"), (F.col("verdict") == BLOCK).alias("blocks")
    )
    host_entries = rules.select(host.alias("key"), F.length(path).alias("path_length"))
    entries = rule_entries.unionByName(host_entries, allowMissingColumns=True).groupBy(
        "key"
    )
    entries = entries.agg(
        F.max("blocks").alias("blocks"),
        F.collect_set("path_length").alias("path_lengths"),
    )
    entries = materialize(
        entries.withColumn("digest", F.xxhash64("key")), "url-entries"
    )

    n_segments = max(math.ceil(entries.count() / keys_per_segment), 1)
    sorted_entries = entries.repartitionByRange(
        n_segments, "digest"
    ).sortWithinPartitions("digest")
    # The text writer preserves raw bytes, supports any file system and uses Spark's commit protocol.
    segments = sorted_entries.mapInArrow(_build_segment, "segment binary").select(
        F.col("segment").cast("string")
    )
    segments.write.text(folder, compression="none")
    return open_url_index(spark, folder)


def open_url_index(spark: SparkSession, folder: str) -> UrlIndex:
    """Distribute a stored index to each executor once. Tasks share the memory-mapped pages off-heap."""
    names = sorted(
        name for name in child_names(spark, folder) if name.startswith("part-")
    )
    if not names:
        raise FileNotFoundError(f"{folder} holds no URL index")
    for name in names:
        spark.sparkContext.addFile(f"{folder}/{name}")
    return UrlIndex(tuple(names))


def apply_url_rules(
    pages: DataFrame, index: UrlIndex, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` and `verdict`, which is `default` if no rule matches.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path runs from there
    to `?` or `#`. A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match takes precedence, with ties broken by the longer host. No shuffle is required.

    All rows are preserved. A URL that is null or lacks `://` gets an empty host and path and a null rule. URLs can
    be any length, since lookups are bounded by the rule lengths. The four output columns are overwritten if present.
    """

    @F.arrow_udf("rule string, blocks boolean")
    def match_rule(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        files = (pa.memory_map(SparkFiles.get(name)) for name in index.segment_names)
        segments = [
            pa.ipc.open_stream(file).read_next_batch() for file in files if file.size()
        ]
        for hosts, paths in batches:
            yield _match_longest_rules(segments, hosts.to_pylist(), paths.to_pylist())

    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    rule_match = match_rule("host", "path")
    verdict = (
        F.when(rule_match["blocks"], BLOCK)
        .when(~rule_match["blocks"], ALLOW)
        .otherwise(default)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    return parsed.withColumns({"rule": rule_match["rule"], "verdict": verdict})


def look_up(
    segment: pa.RecordBatch, keys: pa.Array, digests: np.ndarray
) -> pa.RecordBatch:
    """Return the entries matching `keys`, binary-searching by digest and comparing keys to resolve collisions."""
    stored_digests = segment["digest"].to_numpy()
    pending = np.flatnonzero(
        (digests >= stored_digests[0]) & (digests <= stored_digests[-1])
    )
    slots = np.searchsorted(stored_digests, digests[pending])
    hits = [slots[:0]]
    while len(pending):
        same_digest = (slots < len(stored_digests)) & (
            stored_digests.take(slots, mode="clip") == digests[pending]
        )
        pending = pending[same_digest]
        slots = slots[same_digest]
        same_key = pc.equal(segment["key"].take(slots), keys.take(pending)).to_numpy(
            zero_copy_only=False
        )
        hits.append(slots[same_key])
        pending = pending[~same_key]
        slots = slots[~same_key] + 1
    return segment.take(np.concatenate(hits))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        entries = pa.concat_batches(batches)
        entries = entries.replace_schema_metadata(
            {"longest_key": str(pc.max(pc.utf8_length(entries["key"])))}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, entries.schema) as writer:
            writer.write_batch(entries)
        yield pa.record_batch({"segment": [sink.getvalue().to_pybytes()]})


def _look_up_field(segments: list[pa.RecordBatch], keys: set[str], field: str) -> dict:
    digests = np.fromiter(
        (xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys),
        np.uint64,
    )
    key_array = pa.array(list(keys), pa.string())
    matches = (
        look_up(segment, key_array, digests.view(np.int64)) for segment in segments
    )
    return {
        entry["key"]: entry[field]
        for entries in matches
        for entry in entries.to_pylist()
    }


def _match_longest_rules(
    segments: list[pa.RecordBatch], hosts: list[str], paths: list[str]
) -> pa.Array:
    max_key_length = max(
        (int(segment.schema.metadata[b"longest_key"]) for segment in segments),
        default=0,
    )
    domains_by_host = {
        host: re.findall(r"(?s)\.(?=(.+))", f".{host}"[-max_key_length - 1 :])
        for host in set(hosts)
    }
    path_lengths = _look_up_field(
        segments, set().union(*domains_by_host.values()), "path_lengths"
    )
    candidates = [
        [
            domain + path[:length]
            for domain in domains_by_host[host]
            for length in path_lengths.get(domain, ())
        ]
        for host, path in zip(hosts, paths)
    ]
    is_blocked = _look_up_field(segments, set().union(*candidates), "blocks")
    rules = [
        max(
            (key for key in keys if is_blocked.get(key) is not None),
            key=len,
            default=None,
        )
        for keys in candidates
    ]
    fields = [
        pa.array(rules, pa.string()),
        pa.array(map(is_blocked.get, rules), pa.bool_()),
    ]
    return pa.StructArray.from_arrays(fields, ["rule", "blocks"])
