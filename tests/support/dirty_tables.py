"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted text and archives.
Values are sampled from short lists so that ties, rounding midpoints, zero sums and missing
stages are common.
"""

import zipfile
from datetime import timedelta
from random import Random

from outlay.queries.defaults import FOCUS
from outlay.vocabulary import (
    COMMITTED,
    FUNCTIONS_TOTAL,
    INTRA_BUDGET_TOTAL,
    PAID,
    UNPROCESSED,
    VERIFIED_UNPAID,
)
from tests.support.tables import (
    make_zip_archive,
    make_expense,
    make_filing_rows,
    make_file_row,
    report,
)

LATIN_NAMES = [
    FOCUS,
    "Câmara de Valdoçu",
    "valdoçu",
    'Vila d\'Além; "Sul" - A - B',
    " ",
    None,
]
NAMES = [*LATIN_NAMES, "", "ａ", "\U0001d538", *(f"Cidade {i}" for i in range(24))]
STAGES = [
    *[COMMITTED, PAID] * 4,
    *[UNPROCESSED] * 3,
    VERIFIED_UNPAID,
    f"{PAID} ",
    "",
    None,
]
FUNCTIONS = ["04 - Gestão", "10 - Saúde", "12 - Ensino", "16 - Moradia"]
LATIN_ACCOUNTS = [
    *FUNCTIONS * 8,
    *["06 - Guarda", "10", "\t12 - Ensino - Básico", "\xa016\xa0 - Moradia"],
    *["04.122 - Geral", "10.122 - Geral", "10.301 - Básica", " 10.301 - Básica"],
    *["16.482", "99.001 - X"],
    *[
        "FU10 - Demais Subfunções",
        " FU16",
        "FU1 - X",
        FUNCTIONS_TOTAL,
        INTRA_BUDGET_TOTAL,
    ],
    *[
        "10-Saúde",
        "4 - Gestão",
        "10.30 - Básica",
        "1",
        "100",
        " - 10",
        "10 -",
        "",
        None,
    ],
]
ACCOUNTS = [*LATIN_ACCOUNTS, " 10　 - Saúde", "10\n", "١٠ - X", "12.122 - " + "x" * 900]
AMOUNTS = [
    *[None, 0, "0.01", -49, 49, 50, 400, -400, 800, 2000],
    *["999999.99", 1000000, 1225000, 4000000],
]
POPULATIONS = [None, 0, -5, 100, 100, 300, 300, 4000]
NUMBER_TEXTS = [
    *[
        "1.234,56",
        "1234,5",
        " 12.500 ",
        "+7",
        "-7,5",
        "0,125",
        "-0,005",
        "0",
        "1..2,3.4",
        "007",
    ],
    *["9999999999999999,994", "9999999999999999,995", "9223372036854775807", "9" * 45],
    *["-", "n/d", "R$ 1,00", "(1,00)", "1,00,00", "1,", ",5", "1e3"],
    *["\t1", "1\n", "\xa01", "", None],
]
YEARS = [2019, 2020, 2021, 2022, 2023, 2024, 2024, 2025]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    expenses = [_generate_expense(rng) for _ in range(12_000)]
    expenses += rng.sample(expenses, 200)
    expenses += [_generate_expense(rng, entity=f"Aldeia {i % 40}") for i in range(160)]
    expenses += [
        make_expense("Cidade 1", "14 - Antigo", year=2020),
        make_expense("Cidade 2", "14 - Novo"),
    ]
    return {
        "expenses": expenses,
        "late_filings": _generate_filings(rng),
        "report_archives": _generate_archives(rng),
        "report_files": _generate_report_files(rng),
        "report_lines": [_generate_report_line(rng, i) for i in range(600)],
        "view_requests": [_generate_request(rng, i) for i in range(300)],
    }


def generate_report(rng: Random, num_records: int) -> bytes:
    """Generate a CSV report with shuffled, missing and extra columns, ragged rows and quoting edge cases."""
    values_by_column = {
        "Instituição": LATIN_NAMES,
        "UF": ["AA", "BB", None],
        "População": NUMBER_TEXTS,
        "Coluna": STAGES,
        "Conta": LATIN_ACCOUNTS,
        "Valor": NUMBER_TEXTS,
        "Cod.Ente": ["7", None],
        "Observação": [
            'diz "sim"; ok',
            "a\nb\r\n\r\nc",
            "C:\\pasta\\",
            '"',
            "\x85",
            "#",
            None,
        ],
    }
    header = rng.sample(list(values_by_column), rng.choice([5, 7, 8, 8]))

    def format_csv_line(cells: list[str | None]) -> str:
        texts = [cell or "" for cell in cells]
        return ";".join(
            (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set(';"\r\n') or rng.random() < 0.2
                else text
            )
            for text in texts
        )

    lines = []
    for _ in range(num_records):
        cells = [rng.choice(values_by_column[name]) for name in header]
        lines.append(
            format_csv_line(
                rng.choice([*[cells] * 8, cells[:3], [*cells, "a mais"], []])
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    content = report(
        *lines, header=format_csv_line(header), year=rng.choice(YEARS), end=line_ending
    )
    return content.removesuffix(line_ending.encode()) if rng.random() < 0.3 else content


def _generate_expense(rng: Random, **overrides) -> dict:
    row = make_expense(
        rng.choice(NAMES),
        rng.choice(ACCOUNTS),
        rng.choice(STAGES),
        rng.choice(AMOUNTS),
        rng.choice(YEARS),
        state_code=rng.choice([*["AA"] * 8, "BB", None]),
        population=rng.choice(POPULATIONS),
        entity_code=rng.randrange(30) if rng.random() < 0.003 else None,
    )
    return row | overrides


def _generate_filings(rng: Random) -> list[dict]:
    lines = []
    for i in range(60):
        entity, year = rng.choice([*NAMES[:8], "Nova"]), rng.choice([2024, 2025, 2026])
        num_lines = rng.choice([1, 9, 70])
        line_entities = [
            None if rng.random() < 0.1 else entity for _ in range(num_lines)
        ]
        expenses = [
            _generate_expense(rng, entity=name, fiscal_year=year)
            for name in line_entities
        ]
        delay = timedelta(hours=rng.choice([1, 24, 700]), microseconds=rng.randrange(2))
        lines += make_filing_rows(i * 7001, rng.choice([3, 3, 40, 70]), expenses, delay)
    lines += rng.sample(lines, 200)
    rng.shuffle(lines)
    return lines


def _generate_report_files(rng: Random) -> list[dict]:
    paths = [f"{rng.choice(YEARS)}/r{i}.csv" for i in range(20)]
    paths += ["2024/R.CSV", "2024/velho/r.csv", "rascunhos/r.csv", "r.csv"]
    paths += ["2024/r.csv.bak", "20245/r.csv"]
    return [
        *(make_file_row(path, generate_report(rng, 40)) for path in paths),
        make_file_row("2018/vazio.csv", b""),
        make_file_row("2024/curto.csv", b"sem ano\n2024\n"),
        make_file_row("2024/cabecalho.csv", report()),
    ]


def _generate_archives(rng: Random) -> list[dict]:
    def make_member(name: str = "r.csv") -> tuple[str, bytes]:
        return name, generate_report(rng, 40)

    duplicate = make_member()
    invalid_paths = ["a.zip", "2024/A.ZIP", "2017/velho/a.zip", "rascunhos/a.zip"]
    uncompressed_zip = make_zip_archive(
        make_member(), ("nota.txt", b"intact"), method=zipfile.ZIP_STORED
    )
    contents = {
        **{
            f"{rng.choice(YEARS)}/a{i}.zip": make_zip_archive(make_member())
            for i in range(14)
        },
        "2024/varios.zip": make_zip_archive(
            ("d/", b""), make_member("d/e/R.CSV"), duplicate, ("c.csv", duplicate[1])
        ),
        "2024/copia.zip": make_zip_archive(duplicate),
        "2024/oco.zip": make_zip_archive(
            ("vazio.csv", b""), ("cabecalho.csv", report())
        ),
        "2023/vazio.zip": make_zip_archive(),
        "2023/notas.zip": make_zip_archive(("nota.txt", b"texto")),
        "2023/cortado.zip": make_zip_archive(make_member())[:-30],
        "2023/adulterado.zip": uncompressed_zip.replace(b"intact", b"broken"),
        "2023/nada.zip": b"",
        **dict.fromkeys(invalid_paths, make_zip_archive(make_member())),
        "2016/nota.txt": b"texto",
    }
    return [
        make_file_row(path, data, rng.choice([2023, 2025]))
        for path, data in contents.items()
    ]


def _generate_report_line(rng: Random, line_id: int) -> dict:
    return _generate_expense(rng) | {
        "line_id": line_id,
        "source_file": f"r{line_id % 4}.csv",
        "population_text": rng.choice([*NUMBER_TEXTS, *["1.000"] * 30]),
        "amount_text": rng.choice(NUMBER_TEXTS),
    }


def _generate_request(rng: Random, request_id: int) -> dict:
    codes = ["04", "10", "12", "14", "77"]
    return {
        "request_id": request_id,
        "focus_entity": rng.choice(
            [FOCUS, "Cidade 1", "Cidade 2", "Aldeia 3", "Desconhecida"]
        ),
        "compare_entity": rng.choice([FOCUS, *NAMES]),
        "fiscal_year": rng.choice([*YEARS, 1999]),
        "function_codes": rng.choice([None, [], rng.choices([*codes, None], k=4)]),
        "share_code": rng.choice(codes),
        "min_committed": rng.choice(
            [-500, 0, 400, 1000000, 10**12, rng.randrange(6000000)]
        ),
    }
