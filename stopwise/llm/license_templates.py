"""Text templates matched by the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern and the licence `label` assigned when it matches.

    A match allows up to `edits` word substitutions, insertions or deletions, but must contain all
    `key_phrases` verbatim.
    """

    name: str
    label: str
    text: str
    edits: int = 0
    key_phrases: tuple[str, ...] = ()


def phrase_template(text: str, label: str) -> Template:
    return Template(text, label, text)


def notice_template(label: str, text: str, *key_phrases: str) -> Template:
    return Template(f"{label} notice", label, text, len(text.split()) // 5, key_phrases)


# Names of the four most common licence families.
FAMILY_TEMPLATES = (
    phrase_template("gnu general public license", "gpl"),
    phrase_template("apache license", "apache"),
    phrase_template("cc by", "cc-by"),
    phrase_template("mit license", "mit"),
)

# Names that identify a specific version, a variant or another licence.
NAME_TEMPLATES = (
    phrase_template("gnu general public license version 2", "gpl-2.0"),
    phrase_template("gnu general public license version 3", "gpl-3.0"),
    phrase_template("gnu lesser general public license", "lgpl"),
    phrase_template("gnu affero general public license", "agpl"),
    phrase_template("gnu free documentation license", "gfdl"),
    phrase_template("apache license version 2.0", "apache-2.0"),
    phrase_template("mozilla public license", "mpl"),
    phrase_template("eclipse public license", "epl"),
    phrase_template("bsd license", "bsd"),
    phrase_template("creative commons attribution", "cc-by"),
    phrase_template("cc by nc", "cc-by-nc"),
    phrase_template("cc by nd", "cc-by-nd"),
    phrase_template("cc by sa", "cc-by-sa"),
    phrase_template("creative commons attribution noncommercial", "cc-by-nc"),
    phrase_template("creative commons attribution noderivatives", "cc-by-nd"),
    phrase_template("creative commons attribution sharealike", "cc-by-sa"),
    phrase_template("cc0 1.0", "cc0"),
    phrase_template("all rights reserved", "all-rights-reserved"),
    *(
        phrase_template(f"spdx license identifier {label}", label)
        for label in "mit apache-2.0 gpl-2.0 gpl-3.0 lgpl agpl mpl bsd isc".split()
    ),
)

# Opening text of the standard licence notices used in file headers.
NOTICE_TEMPLATES = (
    notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "is hereby granted",
        "without restriction",
    ),
    notice_template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
        "apache",
        "2.0",
    ),
    *(
        notice_template(
            f"gpl-{version}.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            f"License as published by the Free Software Foundation, either version {version} of "
            "the License",
            "gnu general public",
            f"version {version}",
        )
        for version in (2, 3)
    ),
    notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "source and binary forms",
        "are permitted",
    ),
    notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "for any purpose",
        "is hereby granted",
    ),
    notice_template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla public",
        "2.0",
    ),
    notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
        "public domain",
    ),
)

TEMPLATES = (*FAMILY_TEMPLATES, *NAME_TEMPLATES, *NOTICE_TEMPLATES)
