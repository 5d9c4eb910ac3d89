"""Small input tables covering edge cases. All rows, including the corrupt ones, are synthetic."""

import base64
import gzip
import json
import random
from datetime import datetime, timedelta

from tests.support import make_source_file, make_record

TEXTS = [
    make_source_file(9),
    make_source_file(10),
    make_source_file(10)[:-1],
    make_source_file(19, "ADD", "\r\n"),
    make_source_file(20, "SAY", "\r"),
    make_source_file(25, "caf\xe9", "\x85"),
    make_source_file(40, "x\x00y", "\f"),
    make_source_file(6, "\xc5ngstr\xf6m \xe0"),
    make_source_file(11, "\u30ab\u30ca\u3000\U0001f600", "\u2028"),
    "\ufeff" + make_source_file(21, 'say "a\\b"'),
    "\n" * 10,
    "a\n" * 10_000,
    "a\n" * 10_001,
    "\n" * 10 + "a " * 128_000,
    "\n" * 10 + "a " * 128_001,
    "EIGHTY COLUMN CARD".ljust(80) * 12,
    "",
]

LICENSES = [
    "mit",
    "MIT",
    "\xa0ISC\t",
    "gpl-3.0",
    "Limited Use",
    "bsd-inhouse",
    "new bsd",
    "Public Domain",
    " ",
    "",
    None,
]

MERGES = [
    (7, "TOT", "AL"),
    (0, " ", " "),
    (1, "O", "T"),
    (2, "T", "OT"),
    (3, "A", "L"),
    (4, "1", "1"),
    (5, "M", "O"),
    (6, "\r", "\n"),
    (8, "a", " "),
    (9, "O", "T"),
    (10, "", "x"),
    (11, "\n", "\n"),
    (12, "\xe9", "\xe9"),
]

REPOS = ["a/one", "a/two", "B/three", "b/four", "z/mirror", "\xe4/five", None]


def _make_archive_rows(choice):
    compressed = gzip.compress(make_source_file().encode())
    blobs = {
        f"text-{n}": (gzip.compress(text.encode()), "UTF-8")
        for n, text in enumerate(TEXTS)
    }
    blobs |= {
        "ebcdic": (gzip.compress(TEXTS[5].encode("cp037")), "IBM037"),
        "latin": (gzip.compress(TEXTS[5].encode("latin-1")), "iso-8859-1"),
        "wide": (gzip.compress(TEXTS[8].encode("utf-16")), "UTF-16"),
        "kana": (
            gzip.compress(make_source_file(word="\u30ab").encode("shift_jis")),
            "Shift_JIS",
        ),
        "unassigned": (gzip.compress(b"\x81\n" * 12), "windows-1252"),
        "members": (compressed + gzip.compress(b"END\n"), "us-ascii"),
        "cut": (compressed[:-6], "UTF-8"),
        "checksum": (compressed[:-8] + bytes(4) + compressed[-4:], "UTF-8"),
        "padded": (compressed + bytes(3), "UTF-8"),
        "header": (
            compressed[:3] + b"\x02" + compressed[4:10] + b"??" + compressed[10:],
            "UTF-8",
        ),
        "plain": (make_source_file().encode(), "UTF-8"),
        "nothing": (b"", "UTF-8"),
    }
    blob_charsets = [(blob_id, charset) for blob_id, (_, charset) in blobs.items()] + [
        ("gone", "UTF-8")
    ]
    extensions = {"COBOL": "..Cbl", "REXX": "exec", "RPGLE": ".DDS"}

    def make_metadata_row(blob_id, charset, language, extension):
        return {
            "blob_id": blob_id,
            "src_encoding": charset,
            "detected_licenses": choice(
                [None, [], [choice(LICENSES)], ["MIT", choice(LICENSES)]]
            ),
            "license_type": choice(["permissive", "no_license", "MIT", None]),
            "repo_name": choice(REPOS),
            "path": choice([f"src/{blob_id}", "src/pay.cbl", None]),
            "language": language,
            "extension": extension,
            "branch_name": choice(["main", "", None]),
            "revision_id": choice(["r1", None]),
            "committer_date": choice(
                [
                    datetime(2021, 3, 14, 2, 30),
                    datetime(1969, 12, 31, 23, 59, 59, 500_000),
                    datetime(2097, 1, 1, 0, 0, 0, 1),
                    None,
                ]
            ),
            "visit_date": choice(
                [None, *(datetime(2023, 3, 29) + timedelta(n) for n in range(6))]
            ),
            "length_bytes": choice(
                [None, 0, len(make_source_file(10)), 300, 4_000_000_000]
            ),
        }

    rows = [
        make_metadata_row(*blob, *choice(list(extensions.items())))
        for blob in blob_charsets
    ]
    rows += [
        make_metadata_row("text-3", "UTF-8", *choice(list(extensions.items())))
        for _ in range(60)
    ]
    rows += [
        make_metadata_row(
            choice(["text-1", "text-4", "text-5", "text-9", "ebcdic", "cut", "gone"]),
            choice(
                [
                    "UTF-8",
                    "utf-8",
                    "UTF-8",
                    "US-ASCII",
                    "cp037",
                    "x-site",
                    "hex",
                    "",
                    None,
                ]
            ),
            choice(["COBOL", "REXX", "RPGLE", "PL/I", "JCL", "Cobol"]),
            choice(["cbl", "rexx", "rpgle", "cbl ", "TXT", "", None]),
        )
        for _ in range(90)
    ]
    blob_rows = [(blob_id, data) for blob_id, (data, _) in blobs.items()]
    return rows + rows[:4], [
        *blob_rows,
        ("orphan", compressed),
        ("broken-orphan", b"\x1f\x8b"),
    ]


def _make_repo_rows(choice):
    valid_base64 = base64.b64encode(make_source_file(13).encode()).decode()
    encoded = [
        (base64.b64encode(text.encode()).decode(), False, len(text)) for text in TEXTS
    ]
    encoded += [
        (base64.encodebytes(make_source_file(30).encode()).decode(), False, 1_999_999),
        (f"{valid_base64[:5]}!\t{valid_base64[5:]}", False, 1),
        (valid_base64.rstrip("="), False, 1),
        (valid_base64 + "\xe9", False, 1),
        (valid_base64 + valid_base64, False, 1),
        (None, False, 1),
        (valid_base64, True, 1),
        (valid_base64, None, 1),
        (valid_base64, False, None),
        (valid_base64, False, 2_000_000),
    ]
    contents = [(f"own-{n}", *row) for n, row in enumerate(encoded)]
    eligible_paths = ["a.jcl", "b.pli", "c.hlasm", "d.bms"]
    files = [(row[0], choice(REPOS), choice(eligible_paths)) for row in contents]
    contents += [
        (f"shared-{n}", valid_base64, False, len(make_source_file(13)))
        for n in range(40)
    ]
    paths = [
        "a.jcl",
        "lib/m.pl1",
        "lib/m.txt",
        "X.JCL",
        "x.asm",
        "y.MAC",
        "a.jcl/readme",
        "b.jcl ",
        "b.jcl\n",
        "jcl",
        ".proc",
        "\uff5e.cntl",
        "\U0001f600.bmc",
        "",
        None,
    ]
    ids = [None, "unstored", *(f"shared-{n}" for n in range(38))]
    files += [(choice(ids), choice(REPOS), choice(paths)) for _ in range(90)]
    files += [("shared-0", f"fork/{n % 30}", choice(paths)) for n in range(70)]
    files += [("own-16", f"alone/{n}", "empty.jcl") for n in range(3)]
    contents += [(f"link-{n}", "", False, 5) for n in range(12)]
    files += [
        (f"link-{n // 2}", f"chain/{(n + 1) // 2}", "l.job")
        for n in range(24)
        if n != 15
    ]
    licenses = [(choice(REPOS[:4]), name) for name in LICENSES]
    licenses += [(f"fork/{n}", choice(LICENSES)) for n in range(10)]
    licenses += [("z/mirror", "zlib")] * 9 + [("no/files", "mit")]
    return files + files[:5], contents, licenses


def _make_published_rows(choice):
    dates = [
        "",
        None,
        "2021-02-29T10:00:00",
        "2020-01-01T24:00:00",
        "2020-01-01T23:59:60",
        "2020-01-01T10:00:00.250",
        "2020-01-01T10:00:00.250000",
        "2020-01-01T10:00:00\n",
        "2020-01-01 10:00:00",
        "0000-01-01T10:00:00",
    ]
    rows = [make_record(content=text) for text in [*TEXTS, None]]
    rows += [make_record(commit_date=text, file_path="dated.cbl") for text in dates]
    rows += [
        make_record(
            content=choice([make_source_file(13), TEXTS[3]]),
            repo_name=choice([*REPOS, ""]),
            file_path=choice(["a.jcl", "lib/m.pl1", "src/text-3", None]),
            language=choice(["JCL", "PL/I", "", None]),
            license_type=choice(["no_license", "MIT", None]),
            licenses=choice([None, [], [None], ["", "b", "B"], ["b", "a"], ["a", "b"]]),
            host_url=choice(["https://github.com", None]),
            source=choice(["stack", "bigquery", None]),
            num_tokens=choice([None, -1, 0, 128_000, 128_001]),
        )
        for _ in range(60)
    ]
    return (
        rows
        + [make_record()] * 40
        + [make_record(source=None), make_record(source=None, branch=None)]
    )


def _make_upload_rows():
    def make_line(**overrides):
        return json.dumps(make_record(**overrides))

    nested_array = "[" * 1_100 + "]" * 1_100
    oversized_fields = [
        f'"deep": {nested_array}',
        f'"long": 0.{"1" * 1_100}',
        f'"{"k" * 50_001}": 1',
    ]
    invalid_lines = [
        make_line()[:-9],
        make_line() + make_line(),
        make_line() + "]",
        "[" + make_line() + "]",
        "17",
        "null",
        "\xa0",
        '{"content": "a", "content": "b"}',
        '{"extra": {"a": 1, "a": 2}}',
        '{"content": "a",}',
        "{'content': 'a'}",
        '{"score": NaN}',
        '{"content": 5}',
        '{"num_tokens": "5"}',
        '{"num_tokens": 5.0}',
        '{"num_tokens": 5e0}',
        '{"num_tokens": 9223372036854775808}',
        '{"licenses": "MIT"}',
        '{"licenses": ["MIT", 1]}',
        '{"licenses": [["MIT"]]}',
        r'{"\ud800": 1, "\uD800": 2}',
        r'{"licenses": ["\udc00"]}',
        r'{"content": "a\ud800b"}',
        r'{"content": "\\ud83d\ude00"}',
        f'{{"content": {nested_array}}}',
        f'{{"num_tokens": 1.{"0" * 1_100}}}',
        f'{{"extra": {nested_array[:-1]}}}',
    ]
    uploads = {
        1: {
            "a.jsonl": [make_line(), "", make_line(), " \t\r"],
            "b c.jsonl": [make_line(licenses=["x", None])],
        },
        2: {
            "a.jsonl": [
                "{}",
                '{"Content": "a", "more": {"k": [1]}, "on": true}',
                make_line(branch=""),
            ]
        },
        3: {"a.jsonl": [make_line(content="old")], "b.JSONL": [make_line()]},
        4: {"a.jsonl": ["", " "]},
        5: {"a.txt": [""]},
        6: {
            "a.jsonl": [
                make_line(file_path="dated.cbl", licenses=[name]) for name in "aab"
            ]
            * 8
        },
        7: {
            "a.jsonl": [
                make_line(source=None, content=TEXTS[8]) + "\r",
                make_line(repo_name=None),
            ]
        },
        8: {
            "a.jsonl": [
                ' { "\\u0063ontent" : "\\u0000\\/", "num_tokens": -9223372036854775808 }'
            ]
        },
        9: {
            "a.jsonl": [
                make_line(file_path="new.cbl", licenses=names)
                for names in (None, [], [None])
            ]
        },
        10: {
            "a.jsonl": [
                f"{make_line(file_path='big.cbl')[:-1]}, {field}}}"
                for field in oversized_fields
            ]
        },
        11: {"a.jsonl": [r'{"content": "\\ud800 \ud83d\uDE00"}']},
        12: {
            "a.jsonl": [
                r'{"content": "a?", "x": "\ud800"}',
                r'{"\ud800": 1, "\ud801": 2}',
            ]
        },
        13: {"a.jsonl": [rf'{{"content": "b", "\udfff": {nested_array}}}']},
    }
    uploads |= {
        100 + n: {"a.jsonl": [make_line(), invalid_line]}
        for n, invalid_line in enumerate(invalid_lines)
    }
    return [
        (upload_id, name, line_number, text)
        for upload_id, files in uploads.items()
        for name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def make_edge_case_tables(seed=0):
    """Return rows for every input table, skewed toward one blob, one content ID and one record."""
    choice = random.Random(seed).choice
    metadata, blobs = _make_archive_rows(choice)
    files, contents, licenses = _make_repo_rows(choice)
    texts = enumerate([*TEXTS, *TEXTS[:6], None])
    return {
        "archive_meta": metadata,
        "archive_blobs": blobs,
        "repo_files": files,
        "repo_contents": contents,
        "repo_licenses": licenses,
        "plain_files": [
            (3 * n, choice(["COBOL", "JCL", None]), text) for n, text in texts
        ],
        "published_corpus": _make_published_rows(choice),
        "upload_lines": _make_upload_rows(),
        "tokenizer_merges": MERGES,
    }
