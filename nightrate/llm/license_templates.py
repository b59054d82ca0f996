"""Text templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence label and the text that identifies it. Key phrases are in square brackets and are mandatory."""

    label: str
    wording: str


# Minimal phrases that identify the three most commonly requested licences. All their words are mandatory.
BASE_TEMPLATES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Names, standard notices and SPDX tags of common licences.
NOTICE_TEMPLATES = (
    Template("agpl-3", "under the [GNU Affero General Public License], version 3"),
    Template("agpl-3", "[SPDX-License-Identifier: AGPL-3].0"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template(
        "apache-2",
        "a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2].0"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("cc-by", "under [CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International License"),
    Template(
        "cc-by-nc",
        "[Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    Template("cc-by-nd", "under [CC BY-ND] 4.0"),
    Template("cc-by-sa", "under [CC BY-SA] 4.0"),
    Template(
        "cc-by-sa",
        "[Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2", "under the [GNU General Public License, version 2]"),
    Template(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2].0"),
    Template("gpl-3", "under the [GNU General Public License, version 3]"),
    Template(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3].0"),
    Template(
        "isc",
        "Permission to [use, copy, modify, and/or distribute] this software for any purpose",
    ),
    Template("lgpl", "terms of the [GNU Lesser General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl-2", "terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = (*BASE_TEMPLATES, *NOTICE_TEMPLATES)
