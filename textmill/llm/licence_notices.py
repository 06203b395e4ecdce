"""Licence notices and phrases to look for, by label."""

# Phrases that name a licence by themselves.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

GRANT_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions")
GRANT_0BSD = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
              "is hereby granted")
CONDITION_ISC = "provided that the above copyright notice and this permission notice appear in all copies."
GRANT_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met")
CONDITIONS_BSD = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
CONDITION_BSD_3 = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.")

# Wordings in which files and pages state their licence, and opening passages
# of the licence texts themselves.
WORDINGS = [
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", GRANT_MIT),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a "
                   "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("isc", "Licensed under the ISC License."),
    ("isc", f"{GRANT_0BSD}, {CONDITION_ISC}"),
    ("0bsd", f"{GRANT_0BSD}."),
    ("bsd", GRANT_BSD),
    ("bsd-2-clause", f"{GRANT_BSD}: {CONDITIONS_BSD}"),
    ("bsd-3-clause", f"{GRANT_BSD}: {CONDITIONS_BSD} {CONDITION_BSD_3}"),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
                "you may not use this file except in compliance with the License."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("mpl-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to"),
]

# The GNU licences: label, name, version and date.
GNU = [
    ("gpl-1.0", "General Public License", "1", "February 1989"),
    ("gpl-2.0", "General Public License", "2", "June 1991"),
    ("gpl-3.0", "General Public License", "3", "29 June 2007"),
    ("lgpl-2.0", "Library General Public License", "2", "June 1991"),
    ("lgpl-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("lgpl-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("agpl-3.0", "Affero General Public License", "3", "19 November 2007"),
]

# What Creative Commons licences ask for, and how their versions are called.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def gnu_notices() -> list[tuple[str, str]]:
    """The notice for source files, its form for one version only, the short form and the title of each."""
    free, publisher = "is free software: you can redistribute it and/or modify it", "the Free Software Foundation"
    return [(label, notice) for label, name, version, date in GNU for notice in (
        f"{free} under the terms of the GNU {name} as published by {publisher}, either version {version} of the "
        "License, or (at your option) any later version.",
        f"under the terms of the GNU {name} version {version} as published by {publisher}",
        f"licensed under the GNU {name}, version {version}",
        f"GNU {name} Version {version}, {date} Copyright (C)")]


def creative_commons_notices() -> list[tuple[str, str]]:
    """The long and short wordings and the address of each licence in each version."""
    return [(f"cc-{code}-{version}", notice) for code, name in CREATIVE_COMMONS.items()
            for version, kind in CREATIVE_COMMONS_VERSIONS.items() for notice in (
                f"licensed under a Creative Commons {name} {version} {kind} License",
                f"licensed under the Creative Commons {name} {version} {kind} License",
                f"Licensed under CC {code} {version}.", f"creativecommons.org/licenses/{code}/{version}")]


def all_notices() -> list[tuple[str, str]]:
    """Every notice with its label, and for each label the line that names it in source files."""
    found = [*WORDINGS, *gnu_notices(), *creative_commons_notices()]
    labels = dict.fromkeys(label for label, _ in found if label != "bsd")
    return [*found, *[(label, f"SPDX-License-Identifier: {label}") for label in labels]]


NOTICES = all_notices()
