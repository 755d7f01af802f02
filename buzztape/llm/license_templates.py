"""Notice templates used by the licence scanner."""

import re
from dataclasses import dataclass

# A word is a run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenise(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a licence notice. Square brackets mark the key phrases required for a match."""

    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"the template {self.text!r} needs key phrases in square brackets"
            )

    @property
    def words(self) -> list[str]:
        """All words in the template, in order."""
        return _tokenise(self.text)

    @property
    def key_phrases(self) -> list[list[str]]:
        """The words of each mandatory phrase."""
        return [_tokenise(phrase) for phrase in re.findall(r"\[(.*?)]", self.text)]

    @property
    def slack(self) -> int:
        """The alignment tolerance for reworded notices, in words. Zero if every word is mandatory."""
        return (len(self.words) - sum(map(len, self.key_phrases)) + 2) // 3


# Minimal phrases that indicate a licence or reserved rights.
BASIC_TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

# The names of common public licences and the opening words of their standard notices.
TEMPLATES = (
    *BASIC_TEMPLATES,
    LicenseTemplate("agpl", "GNU [Affero General Public License]"),
    LicenseTemplate("apache-2.0", "[Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "Creative Commons [Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0]"),
    LicenseTemplate(
        "gpl",
        "This program is [free software]: you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation",
    ),
    LicenseTemplate("gpl", "[SPDX-License-Identifier: GPL]"),
    LicenseTemplate("gpl-2.0", "[GNU General Public License, version 2]"),
    LicenseTemplate("gpl-3.0", "[GNU General Public License, version 3]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU [Lesser General Public License]"),
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate("mpl", "[Mozilla Public License]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)
