"""Reading mixed JSON folders and untidy CSV files; all files are made up for the tests."""

from __future__ import annotations

import json
import os

from cinelake.plans import actors


def _put(folder, name, content):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(content if isinstance(content, str) else json.dumps(content, indent=2))


def test_untidy_csv_with_mark_line_ends_and_malformed_lines(spark, scratch):
    header = "Actor,Total Gross,Number of Movies,Average per Movie,#1 Movie,Gross"
    good = ['"Name, Jr.", 4871.70 ,41,118.80,"Film ""A"", again",936.7', "Plain,n/a,3,1.00,Film B,5 "]
    bad = ["Too,few", "One,2,3,4,Film,6,too many"]
    for number, end in enumerate(["\n", "\r\n", "\r"]):
        _put(f"{scratch}/csv", f"{number}.csv", "﻿" + end.join([header, *good, *bad]) + end)
        rows, malformed = actors.read_actor_csv(spark, f"{scratch}/csv/{number}.csv")
        found = sorted((r.actor, r.total_gross and float(r.total_gross), r.number_of_movies, r.top_movie, float(r.gross)) for r in rows.collect())
        assert found == [("Name, Jr.", 4871.7, 41, 'Film "A", again', 936.7), ("Plain", None, 3, "Film B", 5.0)]
        assert sorted(r.malformed_line for r in malformed.collect()) == sorted(bad)
