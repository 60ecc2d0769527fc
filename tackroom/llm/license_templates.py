"""Wording of common licenses as templates for `licenses`.

Text in square brackets may be missing, also nested. Curly brackets hold a replaceable part:
{a|b} stands for any of the wordings, {2-30} for 2 to 30 words of any kind. Everything else is
mandatory. Case, punctuation and line breaks don't matter. The part of a name before the slash
is the license it stands for.
"""

# How texts name a license; each is a phrase without optional or replaceable parts.
NAMES = {
    "mit/name": "MIT License",
    "apache/name": "Apache License",
    "gpl/name": "General Public License",
}

# One line that puts a work under a license.
NOTICES = {
    "mit/notice": "{licensed|released|distributed|available} under the [terms of the] MIT license",
    "apache-2.0/notice": "licensed under the [terms of the] Apache License [{v|version}] 2.0",
    "gpl-2.0/notice": "under the [terms of the] GNU General Public License [as published by the Free Software Foundation] [either] {v2|v 2|version 2}",
    "gpl-3.0/notice": "under the [terms of the] GNU General Public License [as published by the Free Software Foundation] [either] {v3|v 3|version 3}",
    "lgpl/notice": "under the [terms of the] GNU {Lesser|Library} General Public License",
    "agpl-3.0/notice": "under the [terms of the] GNU Affero General Public License",
    "mpl-2.0/notice": "subject to the terms of the Mozilla Public License [{v|version}] 2.0",
    "cc-by-4.0/notice": "licensed under [a] [the] {CC BY|Creative Commons Attribution} 4.0",
    "cc-by-sa-4.0/notice": "licensed under [a] [the] {CC BY-SA|Creative Commons Attribution-ShareAlike} 4.0",
    "cc-by-nc-4.0/notice": "licensed under [a] [the] {CC BY-NC|Creative Commons Attribution-NonCommercial} 4.0",
    "mit/tag": "SPDX-License-Identifier: MIT",
    "apache-2.0/tag": "SPDX-License-Identifier: Apache-2.0",
    "gpl-2.0/tag": "SPDX-License-Identifier: GPL-2.0",
    "gpl-3.0/tag": "SPDX-License-Identifier: GPL-3.0",
    "bsd-3-clause/tag": "SPDX-License-Identifier: BSD-3-Clause",
}

# Whole licenses, as they stand in a LICENSE file or at the top of a source file.
TEXTS = {
    "mit/text": """
        [[The] MIT License [(MIT)]] [Copyright {1-30}]
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies
        or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {1-20} BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
        IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc/text": """
        [ISC License] [Copyright {1-30}]
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {1-10} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {1-10} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
    "bsd/text": """
        [Copyright {1-30}] Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:
        [1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer.
        [2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.
        [[3.] Neither the name of {1-20} nor the names of {1-6} contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.]
        THIS SOFTWARE IS PROVIDED BY {1-20} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {1-20} BE
        LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
        TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
        AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
        ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "apache-2.0/text": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at {http|https}://www.apache.org/licenses/LICENSE-2.0[.html]
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    "gpl/text": """
        {This program|This library|This file} is free software: you can redistribute it and/or modify it under the terms of the GNU
        [Lesser] [Library] [Affero] General Public License as published by the Free Software Foundation; {1-12}
        [(at your option) any later version.]
        {1-12} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU [Lesser] [Library] [Affero] General Public
        License for more details.""",
}

TEMPLATES = NAMES | NOTICES | TEXTS
