"""Allow and block web addresses by a list of hosts and paths, however long the list is.

The list is kept as sorted arrays of 64-bit digests beside the full strings, in files that tasks map into memory: a look-up
touches a few pages of them, and all workers of a machine share these. A batch of addresses is looked up at once by binary
search, and a hit counts only if the stored string is equal too.

Spark sorts and writes the files, each with a range of the digests, so the list never has to fit into one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwright.functions.files import open_for_write, resolve
from streamwright.session import run_folder

#: Entries per index file.
FILE_ENTRIES = 1_000_000


def _digests(texts: list[bytes]) -> np.ndarray:
    """64-bit digests, as signed numbers because Spark sorts these."""
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts)).view(np.int64)


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = _digests([entry.encode() for entry in batch.column("entry").to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array(digests), *batch.columns], ["digest", *batch.schema.names])


def _map(path: str) -> pa.Buffer:
    """A file's bytes: mapped into memory from a local or mounted folder, read from any other store."""
    filesystem, name = resolve(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(name).read_buffer()
    with filesystem.open_input_file(name) as file:
        return file.read_buffer()


@dataclass
class DigestIndex:
    """Where the files of an index lie: (path, least digest, entries) by digest. Small enough to travel with a task."""

    files: list[tuple[str, int, int]]

    def open(self) -> OpenIndex:
        return OpenIndex(self.files)


def build_index(entries: DataFrame, folder: str, file_entries: int = FILE_ENTRIES) -> DigestIndex:
    """Write the distinct ``entry`` strings and their ``value`` strings, sorted by digest, as files in ``folder``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        name = uuid.uuid4().hex  # a task that runs again leaves its first file unused
        digests = table.column("digest").to_numpy()
        for part, content in (("digests", digests.tobytes()), *((c, _packed(table.column(c).to_pylist())) for c in ("entry", "value"))):
            with open_for_write(folder, f"{name}.{part}") as file:
                file.write(content)
        yield pa.RecordBatch.from_pydict({"name": [name], "least": [int(digests[0])], "entries": [len(digests)]})

    keyed = entries.select("entry", "value").mapInArrow(_with_digests, "digest long, entry string, value string")
    files = -(-entries.count() // file_entries) or 1
    rows = (keyed.repartitionByRange(files, "digest").sortWithinPartitions("digest", "entry")
            .mapInArrow(write, "name string, least long, entries long").collect())
    return DigestIndex(sorted(((f"{folder}/{r.name}", r.least, r.entries) for r in rows), key=lambda file: file[1]))


def _packed(texts: list[str]) -> bytes:
    """Strings behind the places where they end."""
    data = [text.encode() for text in texts]
    return np.cumsum([0, *map(len, data)]).astype(np.int64).tobytes() + b"".join(data)


class OpenIndex:
    """An index mapped into the memory of a worker."""

    def __init__(self, files: list[tuple[str, int, int]]):
        self._least = np.array([least for _, least, _ in files], np.int64)
        self._parts = []
        for path, _, entries in files:
            digests = np.frombuffer(_map(f"{path}.digests"), np.int64)
            self._parts.append((digests, *(self._texts(f"{path}.{part}", entries) for part in ("entry", "value"))))

    @staticmethod
    def _texts(path: str, entries: int) -> tuple[np.ndarray, memoryview]:
        buffer = _map(path)
        ends = np.frombuffer(buffer, np.int64, entries + 1)
        return ends, memoryview(buffer).cast("B")[ends.nbytes:]

    def find(self, texts: list[bytes]) -> list[str | None]:
        """The value of each text, or None for texts that the index doesn't hold."""
        wanted = _digests(texts)
        found: list[str | None] = [None] * len(texts)
        owner = np.searchsorted(self._least, wanted, "right") - 1
        for part in np.unique(owner[owner >= 0]).tolist():
            digests, (ends, entries), (value_ends, values) = self._parts[part]
            asked = np.flatnonzero(owner == part)
            at = np.searchsorted(digests, wanted[asked])
            while len(asked):
                hit = at < len(digests)
                hit[hit] = digests[at[hit]] == wanted[asked[hit]]
                asked, at = asked[hit], at[hit]
                other = []
                for k, (i, j) in enumerate(zip(asked.tolist(), at.tolist(), strict=True)):
                    if entries[ends[j]:ends[j + 1]] == texts[i]:
                        found[i] = str(values[value_ends[j]:value_ends[j + 1]], "utf-8")
                    else:  # another string with this digest
                        other.append(k)
                asked, at = asked[other], at[other] + 1
        return found


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``. Query and fragment are left out."""
    behind = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return _lower(F.regexp_extract(url, behind, 1)), F.regexp_extract(url, behind, 2)


def _judge(hosts: DigestIndex, rules: DigestIndex, default: str):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_hosts, known_rules = hosts.open(), rules.open()
        for batch in batches:
            # A rule may stand for the host itself and for each domain above it.
            parents: dict[str, list[str]] = {}
            for host in set(batch.column("host").to_pylist()):
                labels = host.split(".")
                parents[host] = [".".join(labels[k:]) for k in range(len(labels))]
            domains = sorted({domain for above in parents.values() for domain in above})
            lengths = {domain: list(map(int, found.split(","))) for domain, found
                       in zip(domains, known_hosts.find([d.encode() for d in domains]), strict=True) if found}
            asked = []
            for row, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                for domain in parents[host]:
                    asked += [(len(domain) + n, len(domain), row, domain + path[:n]) for n in lengths.get(domain, ()) if n <= len(path)]
            best: list[tuple] = [(-1, -1, None, default)] * len(batch)
            for (size, host_size, row, rule), verdict in zip(asked, known_rules.find([a[3].encode() for a in asked]), strict=True):
                if verdict and (size, host_size) > best[row][:2]:
                    best[row] = (size, host_size, rule, verdict)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([b[2] for b in best], pa.string()), pa.array([b[3] for b in best], pa.string())],
                [*batch.schema.names, "rule", "verdict"])
    return judge


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", file_entries: int = FILE_ENTRIES) -> DataFrame:
    """Judge the ``url`` of every page by ``rules`` (``host``, ``path``, ``verdict``).

    A rule fits its host and all subdomains of it, where the address's path starts with the rule's. The longest fitting rule
    decides (host and path together; of two as long, the one with the longer host), and ``default`` where none fits.
    Hosts of rules are lower-cased. Of repeated rules with different verdicts, the least verdict counts.

    Reads ``page_id`` and ``url``. Returns for every row ``page_id``, ``url``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. A null
    url, or one without ``://``, has an empty host and path, which only a rule for the empty host fits. Repeated rows are each answered, other columns are ignored, and
    an empty table of pages or rules is allowed.
    """
    path = run_folder(pages.sparkSession, "url_rules")
    rules = rules.select(_lower(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    hosts = rules.groupBy(F.col("host").alias("entry")).agg(
        F.array_join(F.array_sort(F.collect_set(F.char_length("path"))).cast("array<string>"), ",").alias("value"))
    known = rules.groupBy(F.concat("host", "path").alias("entry")).agg(F.min("verdict").alias("value"))
    host, rest = split_url("url")
    asked = pages.select("page_id", "url", host.alias("host"), rest.alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return asked.mapInArrow(_judge(build_index(hosts, f"{path}/hosts", file_entries), build_index(known, f"{path}/rules", file_entries), default),
                            f"page_id {kind}, url string, host string, path string, rule string, verdict string")
