"""Text templates for detecting common licences: titles, standard notices and opening grant clauses.

Templates are keyed by SPDX identifier. A licence can have several, since a notice may be one line or a paragraph.
"""

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages"
)


def _build_gnu_templates(name: str, version: str, release_date: str) -> list[str]:
    return [
        f"Licensed under the GNU {name} Public License, version {version}",
        f"GNU {name} Public License Version {version}, {release_date}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
        "(at your option) any later version.",
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
    ]


LICENSE_TEMPLATES = {
    "MIT": [
        "MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "ISC": [
        "ISC License",
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License",
        f"{_BSD_GRANT} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        f"{_BSD_GRANT} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "GPL-2.0": _build_gnu_templates("General", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("General", "3", "29 June 2007"),
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _build_gnu_templates("Affero General", "3", "19 November 2007"),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-Proprietary": ["All rights reserved."],
}
