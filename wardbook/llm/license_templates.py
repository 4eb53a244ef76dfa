"""Names and standard notices of common licenses, and training paragraphs generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN = "unknown"

# Names, SPDX identifiers and characteristic notice text for each license family.
TEMPLATES = {
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "MPL": (
        "Mozilla Public License",
        "Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
}

# Format strings for sentences that mention a license.
SENTENCE_FORMATS = (
    "{}",
    "{}.",
    "Licensed under the {}.",
    "Released under {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the file LICENSE for details.",
    "Copyright (c) 2020 the authors. {}.",
    "Text is available under {}; additional terms may apply.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
)

# Phrases that share words with the templates but do not refer to any of those licenses.
HARD_NEGATIVES = (
    "Example Vendor License",
    "Community License, Version 2.0",
    "a fishing license",
    "the general public",
    "a public source of free software",
    "MIT students",
    "the Apache helicopter",
    "human rights",
    "all seats are reserved",
    "a creative person",
    "the House of Commons",
    "version 3 or later",
    "release 4.0",
    "a domain name",
)


def generate_training_paragraphs(
    templates: Mapping[str, Sequence[str]],
) -> Iterator[tuple[str, str]]:
    """Yield ``(family, paragraph)`` for each phrase and format, augmented with noise prefixes and word deletion."""
    rng = random.Random(0)
    for family, phrases in {**templates, UNKNOWN: HARD_NEGATIVES}.items():
        for phrase in phrases:
            for sentence_format in SENTENCE_FORMATS:
                paragraph = sentence_format.format(phrase)
                yield family, paragraph
                yield family, f"{rng.choice(HARD_NEGATIVES)}. {paragraph}"
                words = phrase.split()
                if len(words) > 6:
                    del words[rng.randrange(len(words))]
                    yield family, sentence_format.format(" ".join(words))
