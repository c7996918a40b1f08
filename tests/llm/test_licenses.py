"""Standard licence files, headers and identifiers; the sources around them are made up for the tests."""

import textwrap

from tillpoint.llm import licenses

GPL_HEADER = """# Reads tables.
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.

import os
"""
APACHE_FILE = """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document.
"""
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int main() { return 0; }
"""


def bsd(*parts):
    return "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n" + "\n\n".join(textwrap.fill(p, 23) for p in parts)


def scanned(spark, files):
    table = spark.createDataFrame(files, "path string, text string").selectExpr("*", "1 AS own", "2 AS `from`", "3 AS above", "'x' AS license")
    found = licenses.scan(table).collect()
    assert len(found) == len(files) and {(r["own"], r["from"], r["above"]) for r in found} <= {(1, 2, 3)}
    return {r.path: (r.license, r.origin) for r in found}


def test_standard_licences_are_found_and_inherited(spark):
    files = {
        "mit/LICENSE": ("MIT", f"MIT License\n\nCopyright (c) 2021 Somebody\n\n{licenses.MIT_GRANT}\n\nThe above copyright notice stays."),
        "two/LICENSE": ("BSD-2-Clause", bsd(licenses.BSD_START, licenses.BSD_END)),
        "three/LICENSE": ("BSD-3-Clause", bsd(licenses.BSD_START, licenses.BSD_NAMES, licenses.BSD_END)),
        "apache/LICENSE": ("Apache-2.0", APACHE_FILE),
        "gpl/COPYING": ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Preamble"),
        "x/gpl.py": ("GPL-3.0", GPL_HEADER),
        "x/mpl.c": ("MPL-2.0", MPL_HEADER),
        "x/spdx.c": ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only\nint x;"),
        "x/other.c": (None, "// SPDX-License-Identifier: Zlib\nint x;"),
        "x/plain.c": (None, "int license_count = 0;"),
    }
    below = [(f"{path.split('/')[0]}/src/a.c", "int a;") for path in files if not path.startswith("x/")]
    found = scanned(spark, [(path, text) for path, (_, text) in files.items()] + below)
    assert {path: found[path][0] for path in files} == {path: name for path, (name, _) in files.items()}
    granted = {path.split("/")[0]: name for path, (name, _) in files.items()}
    assert {path: found[path] for path, _ in below} == {path: (granted[path.split("/")[0]], "inherited") for path, _ in below}


def test_no_files(spark):
    assert scanned(spark, []) == {}
