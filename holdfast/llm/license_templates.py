"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text and its label. ``verbatim`` templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    verbatim: bool = False


# Short phrases that identify a license family.
PHRASES = (
    Template("cc-by", "cc by", verbatim=True),
    Template("gpl", "general public license", verbatim=True),
    Template("reserved", "all rights reserved", verbatim=True),
)

# Public license names and excerpts from their standard notices.
NOTICES = (
    Template("agpl", "GNU Affero General Public License", verbatim=True),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License"
        ' is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express'
        " or implied.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", verbatim=True),
    Template(
        "cc0", "has waived all copyright and related or neighboring rights to this work"
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License", verbatim=True),
    Template("mit", "under the MIT License", verbatim=True),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
