"""Small input tables covering edge cases. All data, including the malformed JSON and XML, is synthetic."""

import hashlib
import json
from datetime import UTC, datetime, timedelta

NBSP = "\N{NO-BREAK SPACE}"
PDF = b"%PDF-1.7 made up"
BIG_PDF = PDF + b"." * 2000
HTML = b"<html>Please sign in</html>"
TEI = 'xmlns="http://www.tei-c.org/ns/1.0"'


def at(seconds: float) -> datetime:
    return datetime(2026, 9, 1, 23, 58, tzinfo=UTC) + timedelta(seconds=seconds)


def page(*hits, **fields) -> str:
    return json.dumps(
        {
            "data": [{"paperId": hit} if isinstance(hit, str) else hit for hit in hits],
            **fields,
        }
    )


def cites(paper_id=None, year=None, own_year=None) -> dict:
    return {
        "cited_paper": {"paper_id": paper_id, "pub_year": year},
        "pub_year": own_year,
    }


def make_authors(*authors) -> list:
    return [
        {"author_id": author} if isinstance(author, str) else author
        for author in authors
    ]


def tei(body: str, header: str = "", after_body: str = "") -> bytes:
    return f"<TEI {TEI}><teiHeader>{header}</teiHeader><text><body>{body}</body>{after_body}</text></TEI>".encode()


def _assign_sequence_keys(key: str, rows: list[dict], **defaults) -> list[dict]:
    """Assign each row an increasing, non-contiguous ``key`` and return the rows in reverse order."""
    return [{key: 7 * index, **defaults, **row} for index, row in enumerate(rows)][::-1]


_FIELD = "Computer Science"
SAVED_SEARCHES = [
    (
        1,
        "r",
        "BROAD",
        '("intrusion detection"~2 | "network intrusion*")',
        "2020-2026",
        _FIELD,
        "Review",
        50,
    ),
    (
        2,
        "r",
        "PRECISE",
        "(IDS | ids | intrusion) + (review* | overview)",
        "2022-",
        f"Medicine,{_FIELD}",
        "",
        None,
    ),
    (3, "r", None, '"a b c"~1 | s* | ()', None, None, None, 1),
    (4, "r", "BROAD", "intrusion + ", "", "", None, None),
    (
        5,
        "r",
        "BROAD",
        'Straße | "größe 2" | "detection intrusion"~40*',
        "-2023",
        None,
        "Review,Review,Book",
        10,
    ),
    (6, "r", "BROAD", "intrusion~x~3", "20x4", None, None, 10),
    (
        7,
        "r",
        "PRECISE",
        "intr* | intrude | in*",
        "2024",
        "Computer Science, Medicine,",
        None,
        10,
    ),
    (8, "r", "PRECISE", "", "2024-2022", None, None, 10),
]

_CS = [_FIELD]
_NEAR_MISS_CITATION_MARKERS = f"[ 7{NBSP}] (Lee & Kim, 2020) (Müller, 2020) [2–٣]"
PAPER_CORPUS = [
    (
        "p1",
        "Intrusion",
        "Detection: a review [1, 3-5] (Lee et al., 2020a).",
        2024,
        "2023-05-01",
        ["Review"],
        _CS,
        3,
    ),
    (
        "p2",
        "İz INTRUSION and odd detection",
        None,
        2022,
        "2022",
        ["Review", None, "Review"],
        ["Medicine", *_CS],
        None,
    ),
    (
        "p3",
        None,
        "intrusion a b c detection; State-of-the-art NIDS",
        2026,
        " 2026",
        ["Review"],
        [None, *_CS],
        0,
    ),
    (
        "p4",
        'Network "intrusions",\nan overview',
        "IDS_2 x a a y b z c",
        2024,
        "20240",
        ["Review"],
        _CS * 2,
        7,
    ),
    (
        "p5",
        "STRASSE or Straße",
        _NEAR_MISS_CITATION_MARKERS,
        2021,
        "2021-02-30",
        ["Book"],
        [],
        1,
    ),
    (
        "p6",
        "intrusion intrusion detection detection intrusion",
        "(Lee [4], 2020)\x1c",
        None,
        None,
        None,
        None,
        None,
    ),
    ("p7", None, None, 2024, "", [], ["Medicine", ""], None),
    (
        "p8",
        "a x x b c",
        "nonintrusion detection, größe 2",
        2023,
        "n.d.",
        ["review"],
        [" Medicine"],
        2,
    ),
    ("p9", "Odd detection, so to say", None, None, None, None, None, None),
]

_MALFORMED_HIT = {
    "paperId": 7,
    "title": ["x"],
    "publicationDate": 2020,
    "publicationTypes": ["A", 1, None, "B"],
    "fieldsOfStudy": {"a": "b"},
    "influentialCitationCount": "3",
}
_FULL_HIT = {
    "paperId": "p1",
    "title": ' Say "hi",\nrésumé ',
    "publicationDate": "2023-05-01",
    "publicationTypes": "Review, Book",
    "fieldsOfStudy": [],
    "influentialCitationCount": 12,
    "matchScore": 0.5,
}
SEARCH_PAGES = [
    (
        1,
        "broad-bulk-p01.json",
        1,
        at(5.9),
        page(_FULL_HIT, _MALFORMED_HIT, None, 4, token="t"),
    ),
    (1, "broad-bulk-p99.json", 2, at(1), page("p2", "p2", "", token="t")),
    (
        1,
        "broad-bulk-p100.json",
        1,
        at(9),
        page({"paperId": "p3", "influentialCitationCount": 1.0}, token=""),
    ),
    (1, "broad-bulk-p101.json", 1, at(0), page("stale", token="t")),
    (
        1,
        "precise-bulk-p01.json",
        2,
        at(200),
        page({"paperId": "p1", "title": "Same name?"}, token=5),
    ),
    (1, "broad-bulk-raw.json", 1, at(0), page("ignored")),
    (1, "broad-bulk-p1.json", 1, at(0), page("ignored")),
    (1, "broad-bulk-p010.json", 1, at(0), page("ignored")),
    (1, "broad-bulk-p02.json\n", 1, at(0), page("ignored")),
    (
        2,
        "broad-bulk-p01.json",
        1,
        at(300),
        page("p2", "p4", token="t", http_status="500"),
    ),
    (
        2,
        "broad-bulk-p02.json",
        1,
        at(301),
        '{\n"http_status": 429,\n"error": "Slow\\ndown",\n"data": [{}]\n}',
    ),
    (2, "broad-bulk-p03.json", 1, at(2), page("stale")),
    (2, "precise-bulk-p02.json", 99, at(302), '{"data": [{"paperId": "cut'),
    (3, "broad-bulk-p01.json", 1, at(400), page("p1", "p5", token="t")),
    (3, "precise-bulk-p01.json", 2, at(400), page("p9") + " trailing"),
    (4, "broad-bulk-p01.json", 1, at(400), '{"data": null, "token": "t"}'),
    (4, "broad-bulk-p02.json", 1, at(401), '{"data": {"paperId": "p1"}}'),
    (4, "precise-bulk-p01.json", 2, at(401), ""),
    (5, "precise-bulk-p01.json", 2, at(500), f"[{page('p1')}]"),
    (
        5,
        "broad-bulk-p01.json",
        1,
        at(500),
        '{"http_status": 500, "error": {"code": 1}}',
    ),
    (6, "notes.txt", 1, at(0), "not a page"),
]


def _make_hit(run_id, mode, paper_id, year=None, **columns) -> dict:
    return {
        "run_id": run_id,
        "search_mode": mode,
        "paper_id": paper_id,
        "pub_year": year,
        **columns,
    }


HIT_ROWS = _assign_sequence_keys(
    "hit_id",
    [
        _make_hit(
            1,
            "BROAD",
            "p1",
            "2025",
            title="one  two THREE four",
            doi=" 10.9/KEEP ",
            publication_types="b, B; a;; b",
        ),
        _make_hit(
            1,
            "PRECISE",
            "p1",
            "2020.9",
            title="Other",
            publication_date="2020-02-29",
            references_pages=" 2\t",
        ),
        _make_hit(
            1,
            "PRECISE",
            "p2",
            "",
            abstract="own",
            doi=NBSP,
            publication_types=' ["y", null, " x, z ", 3, true] ',
        ),
        _make_hit(
            1,
            "BROAD",
            "p2",
            "2010",
            fields_of_study="[a,b]",
            influential_citation_count="+7.0",
        ),
        _make_hit(
            1,
            "precise",
            "p3",
            "2010",
            publication_date="2027-03-01",
            fields_of_study="[]",
            title="NA",
        ),
        _make_hit(
            1,
            "BROAD",
            "p4",
            "2013d",
            publication_date="2021-02-30",
            publication_types="É|e|Z| |é",
        ),
        _make_hit(
            1,
            "BROAD",
            "p5",
            "99999999999",
            publication_date="2019-01-01",
            references_pages="40",
        ),
        _make_hit(
            1,
            "BROAD",
            " p1",
            "nan",
            abstract="",
            doi="",
            influential_citation_count="9" * 20,
        ),
        _make_hit(
            1, "BROAD", "p8", "2020", abstract='own, "quoted"\r\nlines ', title=" null "
        ),
        _make_hit(1, "BROAD", "", "-5", publication_types='["a"] ["b"]'),
        _make_hit(2, "BROAD", None, "2020.", title="\\"),
        _make_hit(3, "BROAD", "p1", None, publication_date="0000-01-01"),
        _make_hit(3, "BROAD", "p3", "2024", publication_date="2024"),
        *(
            _make_hit(4, "BROAD", f"p{index}", "2022", publication_date="2022-01-01")
            for index in range(205)
        ),
    ],
)

PAPER_RECORDS = _assign_sequence_keys(
    "record_seq",
    [
        {
            "paper_id": "p1",
            "citation_count": 5,
            "abstract": "old",
            "journal": {"pages": "1-30"},
            "is_open_access": True,
        },
        {
            "paper_id": "p1",
            "citation_count": 5,
            "external_ids": '{"doi": "10.1/first"}',
        },
        {
            "paper_id": "",
            "paper": {"paper_id": "p1"},
            "citation_count": 9,
            "journal": {"pages": ""},
        },
        {"paper_id": "p1"},
        {"paper_id": "p1", "citation_count": 9},
        {
            "paper_id": "p1",
            "title": "One two three four",
            "abstract": "",
            "pub_year": 2020,
            "publication_date": " 2020-02-29",
            "external_ids": (
                '{"DOI":" HTTPS://DX.DOI.ORG/10.1/AB/ ","CorpusId":7,"n":{"z":[1,{"b":null}],"a":"x, y: é"}}'
            ),
            "is_open_access": False,
            "open_access_pdf": {"url": " https://a.example/ok "},
            "journal": {"pages": f" 010 -{NBSP}19\n"},
            "reference_count": 0,
            "citation_count": 5,
            "authors": make_authors(
                "a1",
                None,
                " a2 ",
                {"author_id": "", "author": {"author_id": "a3"}},
                "a1",
                "a4",
                "zz",
            ),
        },
        {},
        {
            "paper": {"paper_id": ""},
            "authors": make_authors(
                "10", "9", "É", {"author_id": " ", "author": {"author_id": "x"}}
            ),
        },
        {
            "paper_id": "p2",
            "title": "ONE, two: three - four!",
            "external_ids": '{"DOI": "not a doi", "doi": "10.2/unused"}',
            "open_access_pdf": {"url": "see http://doi.example/10.2/U?x=1 now"},
            "journal": {"pages": "123-45"},
            "reference_count": 40,
            "citation_count": 0,
            "authors": make_authors("a1"),
        },
        {
            "paper_id": "p3",
            "external_ids": '{"DOI": "", "doi": "10.2/u?x=1"}',
            "citation_count": 100,
            "authors": [],
        },
        {
            "paper_id": "p4",
            "title": "Editorial",
            "external_ids": '{"DOI": 7, "doi": "10.4/x"}',
            "journal": {"pages": "7-7"},
        },
        {
            "paper_id": "p5",
            "title": "Editorial",
            "external_ids": '{"DOI": "10.5/x"} }',
            "journal": {"pages": "1-20"},
        },
        {
            "paper_id": "p6",
            "external_ids": '["10.6/x"]',
            "open_access_pdf": {"url": ""},
            "journal": {"pages": "1–9"},
        },
        {
            "paper_id": " p7",
            "external_ids": "{}",
            "citation_count": -3,
            "authors": make_authors("a5"),
        },
    ],
    fetched_at=at(0.123456),
)

AUTHOR_RECORDS = _assign_sequence_keys(
    "record_seq",
    [
        {"author_id": "a4", "h_index": 30, "author_name": "Forgotten"},
        {"author_id": "a1", "h_index": 1},
        {"author_id": "\ta1\x1f", "h_index": 10, "author_name": "Name One"},
        {"author_id": "a2", "h_index": 0},
        {"author_id": "", "author": {"author_id": " a3"}, "h_index": 5},
        {"author_id": " ", "author": {"author_id": "a2"}, "h_index": 99},
        {"author_id": "a4"},
        {},
    ],
    fetched_at=at(1),
)

REFERENCE_LISTS = [
    (
        "p1",
        [
            cites("p2", 2018),
            None,
            cites("x1", None, 2025),
            cites("p2", 2018),
            cites("p1"),
            cites(""),
        ],
        [cites("no", 1)],
    ),
    ("p2", [], [cites("p3", 9999), {"pub_year": 0}, cites("x1")]),
    ("p3", None, [cites("p1", 2011), cites("x2", 2030)]),
    ("p4", [cites("x1")], None),
    ("p5", [cites(None, 2022)], None),
    ("p8", [cites("p3", 2019)], None),
    ("x1", [cites("x3")], None),
    ("y1", [cites("p8")], None),
    ("y2", None, None),
    ("y3", [cites("z1"), cites("Z2"), cites("y4")], None),
    ("y4", [], [cites("Z2"), cites("z1"), cites("z1"), cites("y4")]),
]

LOOKUP_CALLS = [
    (1, 1, "paper", 0, 1, 429, at(0)),
    (2, 1, "paper", 0, 2, 429, at(60)),
    (2, 1, "paper", 0, 2, 429, at(60)),
    (3, 1, "author", 0, 1, 429, at(60)),
    (4, 1, "paper", 0, 3, 429, at(120.000001)),
    (5, 1, "paper", 0, 4, 200, at(130)),
    (6, 1, "author", 0, 2, 200, at(131)),
    (7, 1, "references", 0, 1, 404, at(132)),
    (8, 3, "author", 0, 1, None, at(10)),
    (9, 4, "paper", 1, 1, 429, at(1000)),
    (10, 4, "paper", 1, 3, 429, at(1100)),
    (11, 4, "paper", 1, 2, 429, at(1050)),
    (1, 1, "paper", 0, 1, 429, at(0)),
]

MANIFEST_ROWS = [
    (0, "p1", "https://a.example/down", "Same name?"),
    (1, "p2", "https://a.example/down", "Same name!"),
    (2, "p3", "HTTP://B.example:80/login", "Same-name."),
    (3, " p4 ", f"{NBSP}https://a.example/ok", " Same name? "),
    (4, "p5", "https://a.example/retry", "Same name?"),
    (5, " ", "none", "Blank id"),
    (6, "p6", "NaN", None),
    (7, "p6", " ", None),
    (8, None, "https://a.example/ok", "No id"),
    (9, "", None, "No URL"),
    (10, "p7", "https://a.example/retry", "  "),
    (11, "p8", "https://a.example/second", "IDS: a résumé 😀"),
    (12, "p9", "a.example/browser", "Was empty"),
    (13, "p10", "https://a.example/ok", "Stored"),
    (14, "p11", "https://a.example/ok", "Stored"),
    (15, 'p,"12"', "n/a", "Unknown URL"),
    (16, 'p,"12"', "n/a", "Unknown URL"),
]


def _make_response(
    url, fetcher, attempt, status, payload, content_type=None, error=None
) -> tuple:
    return url, fetcher, attempt, at(50 * attempt), status, content_type, payload, error


FETCH_RESPONSES = [
    _make_response("https://a.example/ok", 1, 2, 200, PDF),
    _make_response("https://a.example/retry", 1, 1, 429, HTML, "text/html"),
    _make_response("https://a.example/retry", 1, 3, 302, PDF, "text/html"),
    *(
        _make_response(
            "https://a.example/down", 1, attempt, 503, HTML, "Application/PDF"
        )
        for attempt in (1, 2, 3, 4)
    ),
    _make_response("https://a.example/down", 1, 5, 200, PDF),
    _make_response("https://a.example/down", 3, 1, None, None, error="timeout"),
    _make_response("https://a.example/second", 1, 1, 404, PDF),
    _make_response("https://a.example/second", 1, 2, None, PDF),
    _make_response("https://a.example/second", 2, 1, 206, BIG_PDF),
    _make_response("a.example/browser", 2, 1, 302, PDF),
    _make_response("a.example/browser", 3, 1, None, PDF),
    _make_response("HTTP://B.example:80/login", 1, 1, 200, b" " + PDF),
    _make_response("HTTP://B.example:80/login", 3, 1, None, b""),
    _make_response("https://", 4, 1, 200, b"%pdf-1.4"),
    _make_response("https://a.example/ok", 1, 1, 200, BIG_PDF, "application/pdf"),
    _make_response("https://a.example/ok", 1, 2, 200, PDF),
]

STORED_PDFS = [
    ("Stored.pdf", at(0), HTML),
    ("Was_empty.pdf", at(0), b""),
    ("Stays_empty.pdf", at(0), b""),
    ("same_name_.pdf", at(0), PDF),
    ("Stub.pdf", at(0), PDF),
]

TEI_FILES = [
    (
        "a/b/Same_name_.grobid.tei.xml",
        at(5),
        tei("<p>Intrusion</p><p>detection [2]</p>", "<title>An overview</title>"),
    ),
    (
        "a/c/Same_name_.TEI.XML",
        at(5),
        tei("<div><head>IDS</head><p>A review.</p></div>", "<title>IDS review</title>"),
    ),
    ("z/Same_name_.xml", at(1), tei("<p>Older.</p>")),
    ("z/z/Same_name_.xml", at(9), tei("<p>Cut off")[:-20]),
    ("Stored.xml", at(0), b""),
    ("_hidden.xml", at(0), b"<TEI><text><body><p>No namespace</p></body></text></TEI>"),
    ("p7.xml", at(0), f"<TEI {TEI}/>".encode()),
    ("a/b/x.tei.xml.bak", at(0), tei("<p>Backup</p>")),
    ("a/b/log.txt", at(0), b"converter log"),
]

CONVERTER_RESPONSES = [
    (hashlib.sha256(PDF).hexdigest(), attempt, at(attempt), status, payload, None)
    for attempt, status, payload in [
        (1, 503, HTML),
        (3, 200, tei("<p>Stub</p>")),
        (4, 400, HTML),
        (1, 503, HTML),
    ]
]

TABLES = {
    "saved_searches": SAVED_SEARCHES,
    "paper_corpus": PAPER_CORPUS,
    "search_pages": SEARCH_PAGES,
    "hit_rows": HIT_ROWS,
    "paper_records": PAPER_RECORDS,
    "author_records": AUTHOR_RECORDS,
    "reference_lists": REFERENCE_LISTS,
    "lookup_calls": LOOKUP_CALLS,
    "manifest_rows": MANIFEST_ROWS,
    "fetch_responses": FETCH_RESPONSES,
    "stored_pdfs": STORED_PDFS,
    "tei_files": TEI_FILES,
    "converter_responses": CONVERTER_RESPONSES,
}
