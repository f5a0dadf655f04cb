"""Default notice templates for licence scanning."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice template, with required key phrases in square brackets.

    Matching ignores case and punctuation. If there are no brackets, the entire text is required.
    """

    label: str
    wording: str


# Generic mentions of a licence family, regardless of version.
FAMILY_MENTIONS = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# GNU licence names and versions, keyed by SPDX identifier prefix.
_GNU_LICENSES = {
    "gpl": ("GNU General Public License", ("2.0", "3.0")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "agpl": ("GNU Affero General Public License", ("3.0",)),
}

# Creative Commons licence codes, names and versions.
_CC_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Standard notices and opening sentences of other common licences.
_OTHER_NOTICES = (
    Template("mit", "Released [under the MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    Template("cc0-1.0", "CC0 1.0"),
)

TEMPLATES = (
    *FAMILY_MENTIONS,
    *(
        Template(
            f"{spdx_prefix}-{version}", wording.format(name, version.removesuffix(".0"))
        )
        for spdx_prefix, (name, versions) in _GNU_LICENSES.items()
        for version in versions
        for wording in (
            "licensed under the [{}], [version {}]",
            "under the terms of the [{}] as published by the Free Software Foundation, either "
            "[version {}] of the License",
        )
    ),
    *(
        Template(f"cc-{code}-{version}", wording)
        for code, name in _CC_LICENSES.items()
        for version in _CC_VERSIONS
        for wording in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ),
    *_OTHER_NOTICES,
)
