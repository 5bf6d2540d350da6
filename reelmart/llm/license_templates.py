"""Licence statement templates used as training data for the licence classifier."""

from __future__ import annotations

# Common names for each public licence family, with its SPDX identifiers last.
LICENSE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPLv3",
        "AGPL-3.0",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "the 3-clause BSD license",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 3.0",
        "CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial License",
        "CC BY-NC-SA",
        "CC BY-NC",
        "CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND",
        "CC-BY-ND-4.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike License",
        "CC BY-SA",
        "CC-BY-SA-4.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "ISC": ("the ISC License", "ISC"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "public-domain": ("the Unlicense", "CC0 1.0 Universal", "CC0"),
}

# Sentences that grant a named licence.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is made available under {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

# Excerpts from licence texts and standard notices.
LICENSE_PASSAGES = {
    "Apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Hard negatives: sentences that use licensing terms without granting a licence.
MENTION_TEMPLATES = (
    "What is the difference between {} and others?",
    "The talk explained the history of {}.",
)
NEGATIVE_EXAMPLES = (
    "A driving license is required to rent the car.",
    "The pharmacy is licensed by the state.",
    "All seats were reserved in advance.",
    "The prisoner was released under supervision.",
    "The general public has rights under the law.",
    "This work is part of a project on free software.",
    "The new version is distributed in source and binary packages.",
)


def build_templates() -> list[tuple[str, str]]:
    """Return a ``(family, statement)`` pair for every licence statement."""
    # A bare "License:" label only counts as a grant when followed by a known licence name.
    templates = (*GRANT_TEMPLATES, "License: {}")
    grants = [
        (family, template.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for template in templates
    ]
    excerpts = [
        (family, passage)
        for family, passages in LICENSE_PASSAGES.items()
        for passage in passages
    ]
    # The AGPL and LGPL use the GPL notice with their own name substituted.
    notice = LICENSE_PASSAGES["GPL"][0]
    return (
        grants
        + excerpts
        + [
            (family, notice.replace(LICENSE_NAMES["GPL"][0], LICENSE_NAMES[family][0]))
            for family in ("AGPL", "LGPL")
        ]
    )
