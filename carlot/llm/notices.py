"""Notices of common licences: how statements name them, and their usual headers and grants."""

from __future__ import annotations

# Licence identifiers with the names that statements use, with their article.
NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "BSD": ("the BSD License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPLv3"),
    "GPL": ("the GNU General Public License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "LGPL": ("the GNU Lesser General Public License",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-SA-3.0": ("CC BY-SA 3.0", "the Creative Commons Attribution-ShareAlike 3.0 License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",
                        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
}

# What comes before the name in a statement.
STATEMENTS = ("Licensed under", "Released under", "Distributed under", "Available under", "under the terms of")

# Headers that files carry and grants that open a licence's own text.
TEXTS = {
    "MIT": ("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",),
    "ISC": ("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",),
    "BSD-2-Clause": ("""Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",),
    "BSD-3-Clause": ("""Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright
        holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.""",),
    "BSD": ("""Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",),
    "Apache-2.0": ("""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
                   "Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    "MPL-2.0": ("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",),
    "GPL-2.0": ("""This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
        your option) any later version.""", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": ("""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "LGPL-2.1": ("""This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
        License, or (at your option) any later version.""",),
    "AGPL-3.0": ("""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",),
}


def common_notices() -> list[tuple[str, str]]:
    """Licence identifier and text of every notice: statements by name, file tags, headers and grants."""
    statements = [(licence, f"{start} {name}") for licence, names in NAMES.items() for name in names for start in STATEMENTS]
    tags = [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    return statements + tags + [(licence, text) for licence, texts in TEXTS.items() for text in texts]
