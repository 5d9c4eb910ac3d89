"""Naive reference implementations of queries that SQL cannot express, each named for its query."""

import base64
import hashlib
import math
import os
import re
import statistics
import zlib
from collections import Counter, defaultdict
from functools import cache, cached_property

import pyarrow.parquet as pq
import tokenizers

from ironquarry.functions.languages import ARCHIVE_EXTENSIONS, DEFAULT_LANGUAGES
from ironquarry.queries import repos_sql
from ironquarry.schemas import EXPORT_RECORD_SCHEMA, FILE_KEY, RECORD_SCHEMA
from tests.support import run_sql


def decompress_gzip(data):
    """Decompress and concatenate all gzip members, or return None if any is corrupt."""
    members = []
    while data or not members:
        decompressor = zlib.decompressobj(wbits=31)
        try:
            members.append(decompressor.decompress(data))
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        data = decompressor.unused_data
    return b"".join(members)


def decode(raw, charset):
    try:
        "a".encode(charset or "")
        return "ok", raw.decode(charset)
    except LookupError:
        return "unknown_charset", None
    except UnicodeError:
        return "malformed", None


def count_words(text):
    return len(text.split())


def make_bpe_token_counter(merges):
    """Return a BPE token counter that rescans all adjacent pairs after every merge."""
    ranks = {
        (left.encode(), right.encode()): rank
        for rank, left, right in sorted(merges)[::-1]
    }

    @cache
    def count_subwords(pretoken):
        subwords = [bytes([byte]) for byte in pretoken.encode()]
        while True:
            pairs = enumerate(zip(subwords, subwords[1:]))
            candidates = [
                (ranks[pair], index) for index, pair in pairs if pair in ranks
            ]
            if not candidates:
                return len(subwords)
            _, index = min(candidates)
            subwords[index : index + 2] = [subwords[index] + subwords[index + 1]]

    return lambda text: sum(
        map(count_subwords, re.findall("[A-Za-z]+|[0-9]+| +|[^A-Za-z0-9 ]+", text))
    )


def first_failed_check(text, count_tokens=count_words, min_lines=10):
    num_lines = len(text.splitlines())
    checks = {
        "empty": text == "",
        "too_few_lines": num_lines < min_lines,
        "too_many_lines": num_lines > 10_000,
        "too_many_tokens": count_tokens(text) > 128_000,
    }
    return next((name for name, failed in checks.items() if failed), None)


def select_columns(row, *names):
    return {name: row[name] for name in names}


def group_rows(rows, *keys):
    """Group rows by `keys` and return a (key columns, rows) pair for each group."""
    grouped = defaultdict(list)
    for row in rows:
        grouped[tuple(row[key] for key in keys)].append(row)
    return [(dict(zip(keys, values)), members) for values, members in grouped.items()]


def tokens(rows):
    return sum(row["num_tokens"] for row in rows)


def assign_shards(records, target_bytes, languages=DEFAULT_LANGUAGES):
    """Sort records deterministically and assign each a `shard_no` and `line_no`."""

    def nulls_first(value):
        if value is None:
            return ()
        return (list(map(nulls_first, value)) if isinstance(value, list) else value,)

    def sort_key(record):
        is_repo_record = record.get("source") == "bigquery"
        origin_rank = (
            len(languages) if is_repo_record else languages.index(record["language"])
        )
        return origin_rank, [
            nulls_first(record.get(name))
            for name in [*RECORD_SCHEMA.names[1:], "content"]
        ]

    rows, byte_offset, line_counts = [], 0, Counter()
    for record in sorted(records, key=sort_key):
        shard = byte_offset // target_bytes
        line_counts[shard] += 1
        rows.append({"shard_no": shard, "line_no": line_counts[shard], **record})
        byte_offset += len((record["content"] or "").encode())
    return rows


class BruteForceOracle:
    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def blobs(self):
        return {
            row["blob_id"]: decompress_gzip(row["data"])
            for row in self.table("archive_blobs")
        }

    @cached_property
    def count_pieces(self):
        return make_bpe_token_counter(
            tuple(row.values()) for row in self.table("tokenizer_merges")
        )

    @cached_property
    def files(self):
        """All listing rows, enriched with record columns, decode status and rejection reason."""
        files = self.table("archive_meta")
        for file in files:
            raw = self.blobs.get(file["blob_id"])
            commit_time = file["committer_date"]
            error_status = "damaged" if file["blob_id"] in self.blobs else "missing"
            status, text = (
                (error_status, None)
                if raw is None
                else decode(raw, file["src_encoding"])
            )
            extension = re.sub(r"^\.*", "", (file["extension"] or "").lower())
            is_allowed = extension in ARCHIVE_EXTENSIONS.get(
                file["language"].upper(), [extension]
            )
            if status != "ok":
                reason = status
            else:
                reason = first_failed_check(text) if is_allowed else "bad_extension"
            file.update(
                raw=raw,
                status=status,
                reason=reason,
                allowed=is_allowed,
                normalized_extension=extension,
                content=text,
                num_tokens=count_words(text or ""),
                source="stack",
                host_url="https://github.com",
                commit_date=commit_time and commit_time.isoformat(),
                commit_year=commit_time and commit_time.year,
                visit_day=file["visit_date"] and file["visit_date"].date(),
                charset=file["src_encoding"] and file["src_encoding"].upper(),
                file_path=file["path"],
                licenses=file["detected_licenses"],
                branch=file["branch_name"],
            )
        return files

    def listed(self, languages=DEFAULT_LANGUAGES):
        return [file for file in self.files if file["language"] in languages]

    def kept(self, languages=DEFAULT_LANGUAGES):
        return [file for file in self.listed(languages) if not file["reason"]]

    def fetch_blobs(self):
        rows = []
        for key, (file, *_) in group_rows(self.files, "blob_id"):
            raw = file["raw"]
            if raw is None:
                rows.append(
                    key | {"status": file["status"], "num_bytes": None, "sha256": None}
                )
            else:
                digest = hashlib.sha256(raw).hexdigest()
                rows.append(
                    key | {"status": "ok", "num_bytes": len(raw), "sha256": digest}
                )
        return rows

    def decode_charset(self):
        groups = group_rows(self.files, "blob_id", "src_encoding")
        return [
            key | select_columns(files[0], "status", "content") for key, files in groups
        ]

    def normalize_archive_rows(self):
        return [
            select_columns(file, *RECORD_SCHEMA.names)
            for file in self.files
            if file["status"] == "ok"
        ]

    def ingest_archive(self, languages=DEFAULT_LANGUAGES):
        return [
            select_columns(file, *RECORD_SCHEMA.names) for file in self.kept(languages)
        ]

    def ingest_archive_folders(self):
        folders = [*DEFAULT_LANGUAGES, "JCL"]
        case_variants = {
            file["language"]
            for file in self.files
            if file["language"].upper() in folders
        }
        return self.ingest_archive(case_variants)

    def build_corpus_custom_rules(self):
        allowlist = {
            "COBOL": [*ARCHIVE_EXTENSIONS["COBOL"], "copy", "sqb"],
            "REXX": ARCHIVE_EXTENSIONS["REXX"],
            "RPGLE": ["rpgle", "sqlrpgle", "rpgleinc"],
        }
        files = [
            f
            for f in self.listed()
            if f["normalized_extension"] in allowlist[f["language"]]
        ]
        records = [
            select_columns(file, *RECORD_SCHEMA.names)
            for file in [*files, *self.wider_repo_files()]
        ]
        return [
            record
            for record in records
            if not first_failed_check(record["content"] or "")
        ]

    def wider_repo_files(self):
        suffixes = "jcl proc cntl pli pl1 plinc plc asm mac mlc cpy bms map".split()
        languages = dict(
            zip(suffixes, ["JCL"] * 3 + ["PL/I"] * 4 + ["HLASM"] * 4 + ["BMS"] * 2)
        )
        candidates_sql = f"""
        FROM ({repos_sql.DEDUP_BY_CONTENT_ID}) JOIN repo_contents USING (id)
        LEFT JOIN ({repos_sql.CLASSIFY_LICENSE}) USING (repo_name)
        WHERE NOT "binary" AND size < 5000000 AND path LIKE '%.%' AND content IS NOT NULL
        """
        for row in run_sql(self.folder, candidates_sql).to_pylist():
            suffix = row["path"].rpartition(".")[2]
            base64_chars = re.sub("[^A-Za-z0-9+/=]", "", row["content"])
            is_well_formed = row["content"].isascii() and re.fullmatch(
                "[^=]*={0,2}", base64_chars
            )
            if suffix in languages and is_well_formed and len(base64_chars) % 4 == 0:
                _, text = decode(base64.b64decode(base64_chars), "utf-8")
                yield dict.fromkeys(RECORD_SCHEMA.names, "") | {
                    "content": text,
                    "repo_name": row["repo_name"],
                    "file_path": row["path"],
                    "language": languages[suffix],
                    "extension": suffix,
                    "license_type": row["license_type"] or "no_license",
                    "licenses": row["licenses"] or [],
                    "host_url": "https://github.com",
                    "source": "bigquery",
                    "num_tokens": count_words(text or ""),
                }

    def build_corpus_bucketed(self):
        return self.build_corpus()

    def shard_corpus(self):
        return assign_shards(self.build_corpus(), 2_000_000)

    def build_corpus_pretrained_tokenizer(self):
        tokenizer = tokenizers.Tokenizer.from_file(
            f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        )
        oracle = BruteForceOracle(self.folder)
        oracle.count_pieces = cache(
            lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        )
        return oracle.build_corpus_model_tokens()

    def archive_ingest_stats(self):
        rows = []
        for language in [*DEFAULT_LANGUAGES, "HLASM"]:
            listed = self.listed([language])
            readable = [file for file in listed if file["status"] == "ok"]
            num_allowed = sum(file["allowed"] for file in readable)
            num_kept = len(self.kept([language]))
            rows.append(
                {
                    "language": language,
                    "listed": len(listed),
                    "no_content": len(listed) - len(readable),
                    "bad_extension": len(readable) - num_allowed,
                    "failed_gate": num_allowed - num_kept,
                    "kept": num_kept,
                }
            )
        return rows

    def daily_archive_counts(self):
        return [
            key
            | {
                "listed": len(files),
                "no_content": sum(file["status"] != "ok" for file in files),
                "kept": sum(not file["reason"] for file in files),
                "tokens": tokens(file for file in files if not file["reason"]),
            }
            for key, files in group_rows(self.listed(), "visit_day", "language")
        ]

    def archive_rejects(self):
        columns = ("blob_id", "repo_name", "path", "language", "reason")
        return [
            select_columns(file, *columns) for file in self.listed() if file["reason"]
        ]

    def unlisted_extension_yield(self):
        rows = []
        rejected = [file for file in self.listed() if not file["allowed"]]
        for key, files in group_rows(rejected, "language", "normalized_extension"):
            usable = [
                file for file in files if not first_failed_check(file["content"] or "")
            ]
            counts = {
                "files": len(files),
                "usable": len(usable),
                "tokens": tokens(usable),
            }
            rows.append(key | counts)
        return rows

    def charset_failure_report(self):
        rows = []
        for key, files in group_rows(self.files, "charset"):
            failed = [
                file
                for file in files
                if file["status"] in ("unknown_charset", "malformed")
            ]
            counts = {
                "files": len(files),
                "decoded": sum(file["status"] == "ok" for file in files),
                "unreadable": sum(file["raw"] is None for file in files),
                "failed": len(failed),
                "valid_utf8": sum(
                    decode(file["raw"], "utf-8")[0] == "ok" for file in failed
                ),
            }
            rows.append(key | counts)
        return rows

    def commit_year_profile(self):
        rows = []
        for key, files in group_rows(self.kept(), "language", "commit_year"):
            year, language_files = key["commit_year"], self.kept([key["language"]])
            running_total = year and tokens(
                f for f in language_files if (f["commit_year"] or math.inf) <= year
            )
            counts = {
                "records": len(files),
                "tokens": tokens(files),
                "tokens_so_far": running_total,
            }
            rows.append(key | counts)
        return rows

    def reconcile_blob_store(self):
        files_by_blob = {
            key["blob_id"]: files for key, files in group_rows(self.files, "blob_id")
        }
        rows = []
        for blob_id in files_by_blob | self.blobs:
            files, raw = files_by_blob.get(blob_id, []), self.blobs.get(blob_id)
            lengths = {file["length_bytes"] for file in files}
            findings = {
                "missing": blob_id not in self.blobs,
                "orphan": not files,
                "damaged": blob_id in self.blobs and raw is None,
                "wrong_length": raw is not None and lengths - {None, len(raw)},
            }
            blob = {"blob_id": blob_id, "meta_rows": len(files)}
            rows += [
                blob | {"finding": name}
                for name, detected in findings.items()
                if detected
            ]
        return rows

    def fit_token_estimator(self):
        usable = [
            f
            for f in self.listed()
            if f["status"] == "ok" and f["length_bytes"] is not None
        ]
        rows = []
        for key, files in group_rows(usable, "language"):
            xs = [file["length_bytes"] for file in files]
            ys = [self.count_pieces(file["content"]) for file in files]
            regression = dict.fromkeys(("slope", "intercept", "rmse"))
            if len(set(xs)) > 1:
                slope, intercept = statistics.linear_regression(xs, ys)
                mse = statistics.fmean(
                    (intercept + slope * x - y) ** 2 for x, y in zip(xs, ys)
                )
                regression = {
                    "slope": slope,
                    "intercept": intercept,
                    "rmse": math.sqrt(mse),
                }
            rows.append(key | {"files": len(files)} | regression)
        return rows

    def count_model_tokens(self):
        texts = {row["file_id"]: row["content"] for row in self.table("plain_files")}
        return [
            {
                "file_id": file_id,
                "num_tokens": None if text is None else self.count_pieces(text),
            }
            for file_id, text in texts.items()
        ]

    def compare_token_counts(self):
        files = self.table("plain_files")
        eligible_files = [
            f for f in files if 10 <= len((f["content"] or "").splitlines()) <= 10_000
        ]
        rows = []
        for key, files in group_rows(eligible_files, "language"):
            word_counts = [count_words(file["content"]) for file in files]
            token_counts = [self.count_pieces(file["content"]) for file in files]
            counts = {
                "files": len(files),
                "word_tokens": sum(word_counts),
                "model_tokens": sum(token_counts),
                "ratio": (
                    sum(token_counts) / sum(word_counts) if sum(word_counts) else None
                ),
                "disputed": sum(
                    (a > 128_000) != (b > 128_000)
                    for a, b in zip(word_counts, token_counts)
                ),
            }
            rows.append(key | counts)
        return rows

    def repo_copy_families(self):
        nonempty_ids = {
            row["id"] for row in self.table("repo_contents") if (row["size"] or 0) > 0
        }
        files = run_sql(self.folder, repos_sql.FILTER_PATH_SUFFIX).to_pylist()
        edges = [
            f for f in files if f["id"] in nonempty_ids and f["repo_name"] is not None
        ]
        component_by_repo = {}
        for _, copies in group_rows(edges, "id"):
            repo_names = {file["repo_name"] for file in copies}
            component = repo_names.union(
                *(component_by_repo.get(name, ()) for name in repo_names)
            )
            component_by_repo.update(dict.fromkeys(component, component))
        return [
            {"repo_name": name, "family": min(component), "family_size": len(component)}
            for name, component in component_by_repo.items()
        ]

    @cached_property
    def repo_records(self):
        return run_sql(self.folder, repos_sql.INGEST_REPOS).to_pylist()

    def build_corpus(self):
        return self.ingest_archive() + self.repo_records

    union_sources = build_corpus

    def build_corpus_archive_only(self):
        return self.ingest_archive(["COBOL", "JCL", "PL/I", "HLASM"])

    def _recounted(self, records):
        return [
            select_columns(row, *RECORD_SCHEMA.names)
            | {"num_tokens": self.count_pieces(row["content"])}
            for row in records
            if not first_failed_check(row["content"] or "", self.count_pieces)
        ]

    def build_corpus_model_tokens(self):
        repo_files = run_sql(self.folder, repos_sql.NORMALIZE_REPO_ROWS).to_pylist()
        return self._recounted(
            [file for file in self.listed() if file["allowed"]] + repo_files
        )

    def recount_published(self):
        return self._recounted(self.table("published_corpus"))

    def export_language_splits(self, languages=DEFAULT_LANGUAGES, min_lines=10):
        return [
            select_columns(file, *EXPORT_RECORD_SCHEMA.names)
            for file in self.listed(languages)
            if not first_failed_check(file["content"] or "", min_lines=min_lines)
        ]

    def refresh_language_splits(self):
        refreshed_records = self.export_language_splits(["REXX", "PL/I"], min_lines=20)
        return self.export_language_splits(["COBOL"]) + refreshed_records

    def publish_language_exports(self):
        return [row | {"source": None} for row in self.export_language_splits()]

    def build_and_publish(self):
        return self.table("published_corpus") + self.build_corpus()

    def build_stats(self):
        records_by_origin = {
            language: self.kept([language]) for language in DEFAULT_LANGUAGES
        }
        records_by_origin |= {
            "bigquery": self.repo_records,
            "total": self.build_corpus(),
        }
        return [
            {"origin": origin, "records": len(records), "tokens": tokens(records)}
            for origin, records in records_by_origin.items()
        ]

    def top_repos_by_tokens(self):
        rows = []
        for _, records in group_rows(self.build_corpus(), "language"):
            records_with_repo = [row for row in records if row["repo_name"] is not None]
            repos = group_rows(records_with_repo, "language", "repo_name")
            repos.sort(key=lambda repo: (-tokens(repo[1]), repo[0]["repo_name"]))
            for rank, (key, repo_rows) in enumerate(repos[:10], start=1):
                share = tokens(repo_rows) / tokens(records) if tokens(records) else None
                metrics = {
                    "records": len(repo_rows),
                    "tokens": tokens(repo_rows),
                    "token_share": share,
                }
                rows.append(key | {"place": rank} | metrics)
        return rows

    def corpus_repeated_contents(self):
        sources = {
            "archive_records": self.ingest_archive(),
            "repo_records": self.repo_records,
            "published_records": self.table("published_corpus"),
        }
        counts = {
            name: Counter(row["content"] for row in rows)
            for name, rows in sources.items()
        }
        return [
            {"sha256": hashlib.sha256(text.encode()).hexdigest()}
            | {name: counter[text] for name, counter in counts.items()}
            for text in counts["archive_records"] | counts["repo_records"]
            if sum(counter[text] for counter in counts.values()) > 1
        ]

    def release_diff(self):
        old_records = [row | {"fresh": False} for row in self.table("published_corpus")]
        new_records = [row | {"fresh": True} for row in self.build_corpus()]
        rows = []
        for key, records in group_rows(old_records + new_records, *FILE_KEY):
            old_contents = [row["content"] for row in records if not row["fresh"]]
            new_contents = [row["content"] for row in records if row["fresh"]]
            if old_contents and new_contents:
                status = (
                    "unchanged" if set(old_contents) == set(new_contents) else "changed"
                )
            else:
                status = "added" if new_contents else "removed"
            counts = {
                "old_records": len(old_contents),
                "new_records": len(new_contents),
            }
            rows.append(key | {"status": status} | counts)
        return rows
