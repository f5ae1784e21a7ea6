"""Licence detection templates and phrases for generating training examples."""

# Maps each licence family to its common names, SPDX identifiers and distinctive excerpts.
TEMPLATES = {
    "AGPL": (
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
        "GNU AGPL",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Apache Software License",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD-style license",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ),
    "EPL": (
        "Eclipse Public License",
        "SPDX-License-Identifier: EPL",
    ),
    "GPL": (
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "GNU GPL",
        "GPLv2 license",
        "GPLv3 license",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "SPDX-License-Identifier: LGPL",
        "GNU LGPL",
    ),
    "MIT": (
        "MIT License",
        "MIT Licence",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "mozilla.org/MPL/2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": (
        "CC0 1.0",
        "CC0 Public Domain Dedication",
        "SPDX-License-Identifier: Unlicense",
        "released into the public domain",
        "dedicated to the public domain",
    ),
}

# Phrases that commonly precede or follow a licence name.
TEMPLATE_PREFIXES = (
    "",
    "License:",
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "Distributed under the terms of the",
    "This work is licensed under a",
    "This work is licensed under the",
    "Use of this source code is governed by the",
    "Copyright (c) 2020 The Authors. All rights reserved. Available under the",
    "This program is free software: you can redistribute it and/or modify it under the terms "
    "of the",
)
TEMPLATE_SUFFIXES = (
    "",
    "version 2",
    "version 3",
    "4.0 International License",
    "See the LICENSE file for details",
    "you may not use this file except in compliance with the License",
    "as published by the Free Software Foundation, either version 3 of the License, or any "
    "later version",
)

# Synthetic sentences that use licence vocabulary but belong to no known licence family.
HARD_NEGATIVES = (
    "She renewed her driving license in March",
    "He studied at MIT and later taught there",
    "The Apache web server was upgraded to version 2.0",
    "The museum is open to the general public free of charge",
    "All seats are reserved, and all rights of way remain open",
    "The House of Commons praised the creative industries",
    "Permission is granted to leave early",
    "The gnu is an antelope, and BSD is an operating system",
    "Send it by mail and cc the team",
    "Licensed under the Example Corporation License, Version 2.0",
    "Released under the terms of a private agreement",
    "The public library has its own domain",
)
