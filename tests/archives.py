"""Small synthetic archives for tests, including deliberately invalid rows."""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playstrata import schemas

TABLE_SCHEMAS = {
    **{
        f"{feed}_v{batch}": schema
        for feed, schema in schemas.FEED_SCHEMAS.items()
        for batch in (1, 2, 3)
    },
    **{f"{feed}_daily": schema for feed, schema in schemas.FEED_SCHEMAS.items()},
    "playlist_corrections": schemas.CORRECTIONS,
    "track_updates": schemas.TRACK_UPDATES,
    "track_lines": schemas.RAW_LINES,
    "playlist_lines": schemas.RAW_LINES,
}

MIDNIGHT = datetime(2024, 3, 4, tzinfo=timezone.utc)

PIDS = [None, -5, 0, 1, 2, 3, 4, 10, 11992, 11992, 11992, 2**62]
POSITIONS = [None, -1, 0, 0, 1, 1, 2, 3, 4, 7, 255, 256, 1023, 1024, 5000, 2**63 - 1]
# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
NAMES = [
    None,
    "",
    " ",
    "Mix",
    " MIX ",
    "m  ix",
    "m\u00a0ix",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f3b5",
    'a"\\\r\n',
]
FLAGS = [None, "true", "false", "TRUE", " t\t", "1", "0", "No", "y", "", "maybe", "2"]
DURATIONS = [None, -1, 0, 9, 10, 200_000, 4_294_967_295]
MALFORMED_LINES = [
    None,
    "",
    " \t",
    "null",
    "[]",
    "{}",
    "retry 7",
    '{"pid": 1, "pos',
    '{"pid": 1, "pos": 2}}',
]


def write_archive(folder, **tables):
    """Write the given lists of row dictionaries as an archive; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_entry(
    pid, pos, song, artist="artist", album="album", duration=1000, **overrides
):
    """Build a raw entry with names derived from its URIs."""
    uris = {"track": song, "album": album, "artist": artist}
    return {
        "pid": pid,
        "pos": pos,
        **{f"{entity}_uri": uri for entity, uri in uris.items()},
        **{f"{entity}_name": uri and uri.title() for entity, uri in uris.items()},
        "duration_ms": duration,
        **overrides,
    }


def make_edit(update_id, minute, *entry_values, **overrides):
    """Build an edit made ``minute`` minutes after midnight and logged at midnight the next day."""
    modified_at = None if minute is None else MIDNIGHT + timedelta(minutes=minute)
    timestamps = {"modified_at": modified_at, "logged_at": MIDNIGHT + timedelta(days=1)}
    return make_entry(*entry_values, update_id=update_id, **{**timestamps, **overrides})


def generate_edge_case_tables(seed=1):
    """Generate random tables from a small pool of edge-case values to force duplicates and conflicts."""
    rng = random.Random(seed)

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
        )

    def random_uri(entity, num_ids):
        return rng.choice(
            [
                None,
                "",
                entity.upper(),
                entity,
                *(f"{entity}{number}" for number in range(num_ids)),
            ]
        )

    def random_entry():
        names = {
            f"{entity}_name": rng.choice(NAMES)
            for entity in ("track", "album", "artist")
        }
        uris = random_uri("song", 20), random_uri("artist", 8), random_uri("album", 6)
        return make_entry(
            rng.choice(PIDS),
            rng.choice(POSITIONS),
            *uris,
            rng.choice(DURATIONS),
            **names,
        )

    def random_playlist():
        pid = rng.choice([*PIDS, *range(98, 110)])
        text_fields = {"name": rng.choice(NAMES), "description": rng.choice(NAMES)}
        return {"pid": pid, **text_fields, "collaborative": rng.choice(FLAGS)}

    def random_edit(update_id):
        modified_at = MIDNIGHT + timedelta(
            minutes=30 * rng.randrange(-4, 26), seconds=rng.choice([0, 0, 0, 1])
        )
        logged_at = modified_at + timedelta(
            hours=rng.choice([-1, 0, 1, 70]), microseconds=rng.choice([0, 1])
        )
        timestamps = {
            "modified_at": rng.choice([None, *[modified_at] * 6]),
            "logged_at": logged_at,
        }
        return {
            **random_entry(),
            **timestamps,
            "update_id": update_id,
            "track_uri": random_uri("song", 26),
        }

    def random_correction(correction_id):
        values = {
            "playlist_name": rng.choice([*NAMES, None, None]),
            "collaborative": rng.choice([None, True, False]),
        }
        return {
            "correction_id": correction_id,
            "playlist_id": rng.choice([*PIDS, 777]),
            **values,
        }

    def random_lines(make_row):
        drifted_values = [
            None,
            "12",
            "-3",
            2.5,
            "7.9",
            "3:45",
            True,
            [1],
            {"pid": 5},
            "+1",
            " 1",
            1999,
        ]
        raw_lines = list(MALFORMED_LINES)
        for _ in range(80):
            row = make_row()
            row[rng.choice([*row, "extra", "PID"])] = rng.choice(drifted_values)
            del row[rng.choice(list(row))]
            raw_lines.append(json.dumps(row, ensure_ascii=rng.random() < 0.5))
        return [
            {
                "line_id": line_id,
                "file_name": f"day{rng.randrange(12)}.json",
                "raw_line": raw_line,
            }
            for line_id, raw_line in enumerate(add_duplicates(raw_lines))
        ]

    # Duplicate a few playlists enough times to produce frequent itemsets and identical song sequences.
    duplicate_playlist_entries = [
        make_entry(
            pid,
            position * (1 + pid % 2),
            f"hit{song}",
            f"artist{song % 3}",
            f"album{song % 2}",
        )
        for pid in range(100, 124)
        for position, song in enumerate(
            [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [0, 1, 2, 3, 4, 5, 0]][pid % 3]
        )
    ]
    return {
        "tracks_v1": add_duplicates(
            duplicate_playlist_entries + [random_entry() for _ in range(250)]
        ),
        **{
            f"tracks_v{batch}": add_duplicates([random_entry() for _ in range(120)])
            for batch in (2, 3)
        },
        **{
            f"playlists_v{batch}": add_duplicates(
                [random_playlist() for _ in range(30)]
            )
            for batch in (1, 2, 3)
        },
        "playlist_corrections": add_duplicates(
            [random_correction(correction_id) for correction_id in range(20)]
        ),
        "track_updates": add_duplicates(
            [random_edit(update_id) for update_id in range(-3, 200)]
        ),
        "track_lines": random_lines(random_entry),
        "playlist_lines": random_lines(random_playlist),
        "tracks_daily": add_duplicates([random_entry() for _ in range(12)]),
        "playlists_daily": add_duplicates([random_playlist() for _ in range(5)]),
    }
