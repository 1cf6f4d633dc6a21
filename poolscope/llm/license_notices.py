"""Notice templates for common licences. Phrases in [brackets] are mandatory; the rest may vary."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    wording: str


# Phrases that identify a licence family regardless of context.
FAMILY_NOTICES = (
    Notice("cc-by", "[CC BY]"),
    Notice("gpl", "[General Public License]"),
    Notice("reserved", "[All rights reserved]"),
)

# Opening lines of the licence texts and of their officially recommended file headers.
_STANDARD_NOTICES = (
    Notice(
        "apache-2.0",
        "Licensed under the [Apache License], [Version 2.0] (the License); you may not use this file except in"
        " compliance with the License.",
    ),
    Notice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided"
        " that the following conditions are met",
    ),
    Notice(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is"
        " hereby granted",
    ),
    Notice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and"
        " associated documentation files (the Software), [to deal in the Software without restriction]",
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0].",
    ),
    Notice(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain].",
    ),
    *(
        Notice(
            label,
            f"you can redistribute it and/or modify it under the terms of the [GNU {name} Public License] as published"
            f" by the Free Software Foundation, either [version {version}] of the License",
        )
        for label, name, version in (
            ("agpl-3.0", "Affero General", "3"),
            ("gpl-2.0", "General", "2"),
            ("gpl-3.0", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3.0", "Lesser General", "3"),
        )
    ),
)

# Licence names as they appear in one-line notices such as "Licensed under ...".
_LICENSE_NAMES = {
    "agpl-3.0": "the [GNU Affero General Public License], [version 3]",
    "apache-2.0": "the [Apache License], Version [2.0]",
    "bsd-2-clause": "the [BSD 2-Clause] License",
    "bsd-3-clause": "the [BSD 3-Clause] License",
    "cc-by-4.0": "[CC BY 4.0]",
    "cc-by-nc-4.0": "[CC BY-NC 4.0]",
    "cc-by-nc-nd-4.0": "[CC BY-NC-ND 4.0]",
    "cc-by-nc-sa-4.0": "[CC BY-NC-SA 4.0]",
    "cc-by-nd-4.0": "[CC BY-ND 4.0]",
    "cc-by-sa-4.0": "[CC BY-SA 4.0]",
    "cc0-1.0": "[CC0] 1.0",
    "gpl-2.0": "the [GNU General Public License], [version 2]",
    "gpl-3.0": "the [GNU General Public License], [version 3]",
    "isc": "the [ISC License]",
    "lgpl-3.0": "the [GNU Lesser General Public License], [version 3]",
    "mit": "the [MIT License]",
    "mpl-2.0": "the [Mozilla Public License] [2.0]",
}

NOTICES = (
    *FAMILY_NOTICES,
    *_STANDARD_NOTICES,
    *(
        Notice(label, f"{verb} under {name}")
        for label, name in _LICENSE_NAMES.items()
        for verb in ("Licensed", "Released")
    ),
    *(Notice(label, f"[SPDX-License-Identifier: {label}]") for label in _LICENSE_NAMES),
)
