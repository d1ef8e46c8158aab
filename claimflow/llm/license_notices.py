"""Notice templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice template. Phrases in braces are required; other words only increase the match score."""

    label: str
    wording: str


# Short phrases that identify a licence family anywhere in the text.
KEY_PHRASES = (
    Notice("cc-by", "{CC BY}"),
    Notice("gpl", "{General Public License}"),
    Notice("reserved", "{All rights reserved}"),
)

# The standard notices and opening sentences of common licences.
STANDARD_NOTICES = (
    Notice(
        "agpl",
        "under the terms of the GNU {Affero General Public License} as published by",
    ),
    Notice(
        "apache", 'Licensed under the {Apache License}, Version 2.0 (the "License")'
    ),
    Notice(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are {permitted}",
    ),
    Notice("bsd", "Released under the {BSD License}"),
    Notice(
        "cc-by",
        "licensed under a {Creative Commons Attribution} 4.0 International License",
    ),
    Notice("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    Notice(
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} 4.0 International License",
    ),
    Notice("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    Notice("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    Notice(
        "cc-by-sa",
        "licensed under a {Creative Commons Attribution-ShareAlike} 4.0 International License",
    ),
    Notice("cc0", "dedicated to the public domain under {CC0 1.0} Universal"),
    Notice(
        "gfdl", "under the terms of the {GNU Free Documentation License}, Version 1.3"
    ),
    Notice("gpl-2", "licensed under the GNU {General Public License, version 2}"),
    Notice(
        "gpl-2",
        "GNU {General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    Notice("gpl-3", "licensed under the GNU {General Public License, version 3}"),
    Notice(
        "gpl-3",
        "GNU {General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    Notice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for {any purpose}",
    ),
    Notice(
        "lgpl",
        "under the terms of the GNU {Lesser General Public License} as published by",
    ),
    Notice("mit", "Released under the {MIT License}"),
    Notice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this software",
    ),
    Notice("mpl", "subject to the terms of the {Mozilla Public License}, v. 2.0"),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
