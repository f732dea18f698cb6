"""Text templates for detecting common licenses: license names and their standard notices."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_CHARS = 4 << 20


class LicenseNotice(NamedTuple):
    """A template that identifies a license. Within a ``family`` of similar templates, only the best match counts."""

    label: str
    text: str
    family: str | None = None

    @property
    def words(self) -> list[str]:
        """The template text, tokenized the same way as documents."""
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())


def collect_notices(df: DataFrame) -> list[LicenseNotice]:
    """Collect the distinct notices from a DataFrame with ``label``, ``text`` and optional ``family`` columns.

    Rows with a null label or text are dropped. Raises ``ValueError`` if the total text length exceeds
    ``MAX_TEMPLATE_CHARS``.
    """
    df = df.select(
        *(name for name in LicenseNotice._fields if name in df.columns)
    ).dropna(subset=["label", "text"])
    if (df.agg(F.sum(F.length("text") + 1)).first()[0] or 0) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may have at most {MAX_TEMPLATE_CHARS} characters"
        )
    return [LicenseNotice(*row) for row in df.distinct().orderBy(df.columns).collect()]


# Phrases that identify a license on an exact match.
PHRASES = (
    LicenseNotice("mit", "under the MIT license"),
    LicenseNotice("apache-2", "Apache License, Version 2"),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
)

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation"
)

# Names and grant clauses of common licenses, quoted from the license texts.
TEMPLATES = (
    *PHRASES,
    *(LicenseNotice(label, name) for label, name in _GNU_NAMES.items()),
    *(
        LicenseNotice(label, _GNU_NOTICE.format(name), family="gnu")
        for label, name in _GNU_NAMES.items()
    ),
    LicenseNotice("apache-2", "Version 2 of the Apache License"),
    LicenseNotice(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseNotice(
        "mit",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
        "the Software is furnished to do so",
        family="permissive",
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        family="permissive",
    ),
    LicenseNotice("mpl", "Mozilla Public License"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc0", "CC0 Public Domain Dedication"),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseNotice("all-rights-reserved", "All rights reserved"),
)
