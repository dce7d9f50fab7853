"""Licence texts and names as templates with optional and replaceable regions.

``<<optional>> ... <<end>>`` may be left out; ``<<any N>>`` stands for up to N words of any
kind, such as a holder's name. All other words are mandatory.
"""

from __future__ import annotations

#: Names that are always reported, by label.
LICENSE_NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this
<<any 5>> and associated documentation files <<any 3>>, to deal in the <<any 3>> without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the <<any 3>>, and to permit persons to whom the
<<any 3>> is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice <<optional>> (including the next paragraph) <<end>> shall be included
in all copies or substantial portions of the <<any 3>>. <<optional>> THE <<any 3>> IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL <<any 12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE <<any 3>> OR THE USE
OR OTHER DEALINGS IN THE <<any 3>>. <<end>>
"""

ISC_GRANT = """
Permission to use, copy, modify, <<optional>> and <<end>> <<optional>> or <<end>> distribute this
software for any purpose with or without fee is hereby granted, provided that the above copyright
notice and this permission notice appear in all copies.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <<any 1>> Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. <<any 1>>
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

BSD_ENDORSEMENT = """
Neither the name of <<any 12>> nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 <<optional>> (the "License") <<end>>; you may not use
this <<any 3>> except in compliance with the License. You may obtain a copy of the License at
"""

GPL_NOTICE = """
<<any 3>> is free software<<optional>>; <<end>> you can redistribute it and/or modify it under the
terms of the GNU <<optional>> Lesser <<end>> General Public License as published by the Free
Software Foundation
"""

#: Wording that is recognised besides the names, by label.
LICENSE_WORDING = [
    ("mit", MIT_GRANT),
    ("isc", ISC_GRANT),
    ("bsd-2-clause", BSD_CONDITIONS),
    ("bsd-3-clause", BSD_CONDITIONS + "<<any 1>>" + BSD_ENDORSEMENT),
    ("apache-2.0", APACHE_NOTICE),
    ("apache-2.0", "apache <<optional>> software <<end>> license <<optional>> version <<end>> 2.0"),
    ("gpl-notice", "this program" + GPL_NOTICE.replace("<<any 3>>", "", 1)),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nc", "cc by nc <<optional>> sa <<end>> <<optional>> nd <<end>>"),
    ("bsd", "bsd <<optional>> 2 clause <<end>> <<optional>> 3 clause <<end>> license"),
]
