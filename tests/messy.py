"""Synthetic test data for a small bank, designed to trigger collisions and edge cases.

Values are sampled from small pools and timestamps from a coarse grid, so that ties, duplicates,
overlaps, exact boundaries, nulls and patterns spanning midnight occur frequently.
"""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from cardhouse import schemas
from cardhouse.schemas import OPEN_END, MIN_TIMESTAMP, Dimension
from tests.support import SECOND, parse_time, make_transaction, version, make_workbook

KEYS = {
    "clients": [f"C{n}" for n in range(14)],
    "accounts": [f"A{n}" for n in range(14)],
    "cards": [f"K{n}" for n in range(16)],
    "terminals": [f"T{n}" for n in range(8)],
}
VERSION_BOUNDARIES = [
    parse_time("02-15"),
    parse_time("02-26 23:50"),
    parse_time("02-27"),
    parse_time("02-27 00:20"),
    parse_time("02-28"),
    parse_time("03-01"),
]
WATERMARK = parse_time("02-26 12:00")
FILE_DATES = [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 2)]
FOLDERS = ["a", "a/b c+d", "_held/100%", "ветка/x=1"]
EXPIRIES = [
    None,
    date(2024, 2, 27),
    date(2024, 2, 28),
    date(2024, 3, 1),
    date(2024, 3, 29),
]
VALUE_POOLS = {
    "last_name": ["Ost", "ost", "Ёлкин", "Ost ", None],
    "first_name": ["Ann", "Bo"],
    "patronymic": ["X", "X", "", None],
    "date_of_birth": [date(1980, 1, 1), None],
    "passport_num": [*(f"P{n}" for n in range(40)), "", "", None],
    "passport_valid_to": [*EXPIRIES, None, None, date(2024, 3, 30)],
    "phone": [*(f"P{n}" for n in range(120)), *["+0 000 000 00 00", "", None] * 12],
    "valid_to": [*EXPIRIES, None, date(2024, 3, 30)],
    "client": [*KEYS["clients"], "nobody", None],
    "account_num": [*KEYS["accounts"], "nowhere", None],
    "terminal_type": ["ATM", "ATM", None],
    "terminal_city": ["North", "North", "North", "north", "Юг", None],
    "terminal_address": ["1 <Main> & Side "],
}


def _random_attributes(rng: Random, dimension: Dimension) -> dict:
    return {name: rng.choice(VALUE_POOLS[name]) for name in dimension.attributes}


def _random_history(rng: Random, dimension: Dimension) -> list[dict]:
    rows = []
    for key in KEYS[dimension.name][:-1]:
        attributes = _random_attributes(rng, dimension)
        for version_index in range(rng.choice([1, 1, 2, 3, 6])):
            if rng.random() < 0.7:
                attributes = _random_attributes(rng, dimension)
            start = (
                MIN_TIMESTAMP
                if version_index == 0 and rng.random() < 0.7
                else rng.choice(VERSION_BOUNDARIES)
            )
            end = rng.choice(VERSION_BOUNDARIES) - SECOND * rng.choice([1, 1, 0, 2])
            end = OPEN_END if rng.random() < (0.4 if version_index else 0.8) else end
            row = version(
                start, end, rng.choice("NNNNY"), **{dimension.key: key}, **attributes
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _valid_dimension_rows() -> dict[str, list[dict]]:
    """Return a well-formed card, account and client row for each pair of expiry dates."""
    cards, accounts, clients = [], [], []
    for index, (account_expiry, passport_expiry) in enumerate(
        product(VALUE_POOLS["valid_to"], repeat=2)
    ):
        key = f"sound{index}"
        cards.append(version(card_num=key, account_num=key))
        accounts.append(version(account_num=key, client=key, valid_to=account_expiry))
        clients.append(version(client_id=key, passport_valid_to=passport_expiry))
    return {
        "dim_cards_hist": cards,
        "dim_accounts_hist": accounts,
        "dim_clients_hist": clients,
    }


def _source(rng: Random, dimension: Dimension, history: list[dict]) -> list[dict]:
    rows = []
    for key in KEYS[dimension.name]:
        if rng.random() < 0.25:
            continue
        existing_versions = [row for row in history if row[dimension.key] == key]
        values = rng.choice(
            [
                *existing_versions,
                {dimension.key: key, **_random_attributes(rng, dimension)},
            ]
        )
        row = {
            "update_dt": rng.choice(
                [None, WATERMARK, WATERMARK + SECOND / 2, *VERSION_BOUNDARIES]
            )
        }
        for name in dimension.types:
            should_pad = name in dimension.padded and values[name] is not None
            value = (
                values[name] + " " * rng.randrange(3) if should_pad else values[name]
            )
            row[dimension.source_names.get(name, name)] = value
        rows.append(row)
    return rows


def _random_changes(rng: Random) -> list[dict]:
    rows = []
    for dimension in schemas.SOURCE_DIMENSIONS:
        states = [_random_attributes(rng, dimension) for _ in range(3)]
        for _ in range(200):
            key = rng.choice(
                [*KEYS[dimension.name], *KEYS[dimension.name][:1] * 9, None]
            )
            changed_at = rng.choice(VERSION_BOUNDARIES) + SECOND * rng.randrange(8) / 2
            row = {
                "change_no": rng.randrange(5),
                "table_name": rng.choice([*[dimension.name] * 20, "tariffs", None]),
                "op": rng.choice([*"IIUUUUDDDu", None]),
                "changed_at": changed_at,
                "arrived_at": rng.choice(VERSION_BOUNDARIES),
            }
            for name, value in {dimension.key: key, **rng.choice(states)}.items():
                if value and name in dimension.padded:
                    value += " " * rng.randrange(2)
                row[dimension.source_names.get(name, name)] = value
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _transactions(rng: Random, base_times: list[datetime], episodes: int) -> list[dict]:
    rows = []
    for _ in range(episodes):
        card = rng.choice([*KEYS["cards"], *["K0"] * 8, None])
        event_time = rng.choice(base_times) + SECOND * 600 * rng.randint(-9, 6)
        amount = rng.choice([0, 4, 9])
        terminal = rng.choice(KEYS["terminals"])
        results = ["REJECT"] * rng.choice([0, 0, 1, 3, 3, 6]) + ["SUCCESS"] * 2
        for result in results:
            if rng.random() < 0.3:
                terminal = rng.choice([*KEYS["terminals"], None])
            row = make_transaction(
                str(rng.randrange(700)),
                event_time,
                amount,
                card_num=card,
                terminal=terminal,
                oper_type=rng.choice(["PAYMENT", "WITHDRAW", None]),
                oper_result=(
                    result if rng.random() < 0.95 else rng.choice(["success", None])
                ),
            )
            for _ in range(rng.choice([1] * 12 + [2, 3])):
                batch_offset_days = rng.choice([0] * 20 + [-1, -9, 1, 3, 4])
                rows.append(
                    row
                    | {"batch_date": event_time.date() + timedelta(batch_offset_days)}
                )
            event_time += SECOND * rng.choice(
                [0, 1, 1, 1, 25, 25, 59, 400, 1199, 1200, 1201]
            )
            amount -= rng.choice([1] * 7 + [0])
    return rows


def _random_file_lines(rng: Random, stored: list[dict]) -> list[dict]:
    corruptions = [
        lambda line: "",
        lambda line: line.rpartition(";")[0],
        lambda line: ";" + line.partition(";")[2],
        lambda line: line.replace(" ", "T", 1),
        lambda line: line.replace(",00", ",", 1),
        lambda line: line.replace(",00", "99999.995", 1),
        lambda line: line.replace(",00", ".005", 1),
        lambda line: line.replace(";", "\N{NO-BREAK SPACE};\t") + "\r",
        lambda line: line + ';"extra',
    ]
    files = {
        "a/transactions_31022024.txt": ["x"],
        "a/notes.txt": [],
        "transactions_01032024.txt": [],
    }
    for folder in FOLDERS:
        for day in FILE_DATES:
            rows = _transactions(rng, [parse_time(f"{day:%m-%d}")], episodes=8)
            rows += rng.sample(stored, 5)
            lines = [_format_line(row) for row in rows]
            lines += [
                corrupt(rng.choice(lines)) for corrupt in rng.sample(corruptions, 3)
            ]
            files[f"{folder}/transactions_{day:%d%m%Y}.txt"] = lines
    return [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, lines in files.items()
        for line_no, line in enumerate([_format_line(stored[0]), *lines], 1)
    ]


def _format_line(row: dict) -> str:
    amount = f"{row['amt']:.2f}".replace(".", ",")
    text_fields = [
        row[name] or "" for name in ("card_num", "oper_type", "oper_result", "terminal")
    ]
    return ";".join([row["trans_id"], str(row["trans_date"]), amount, *text_fields])


def _random_workbooks(rng: Random) -> list[dict]:
    files = {}
    for folder in FOLDERS[:3]:
        for day in FILE_DATES:
            terminals = [
                [key, *_random_attributes(rng, schemas.TERMINALS).values(), "ignored"]
                for key in rng.choices([*KEYS["terminals"], None], k=4)
            ]
            dates = [
                *EXPIRIES,
                *FILE_DATES,
                "2024-03-01",
                "2024-02-20",
                "2024-02-30",
                "soon",
            ]
            passports = VALUE_POOLS["passport_num"]
            entries = [
                [entry_date, rng.choice(passports)]
                for entry_date in rng.sample(dates, 9)
            ]
            files[f"{folder}/terminals_{day:%d%m%Y}.xlsx"] = make_workbook(
                {"cover": [["x"], ["y"]], "terminals": [["id"], [], *terminals]}
            )
            files[f"{folder}/passport_blacklist_{day:%d%m%Y}.xlsx"] = make_workbook(
                {"blacklist": [[day, "P0"], *entries]}
            )
    valid_workbook = make_workbook({"terminals": [["id"], ["T0", "POS", "Far"]]})
    files |= {
        "z/terminals_02032024.xlsx": valid_workbook[: len(valid_workbook) // 2],
        "z/passport_blacklist_02032024.xlsx": valid_workbook,
        "z/terminals_01032024.xlsx.blackup": valid_workbook,
    }
    return [{"file_path": path, "content": content} for path, content in files.items()]
