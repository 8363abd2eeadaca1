"""Templates for common license notices."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "share_alike",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class Template(NamedTuple):
    """The text of one license notice. `license` is the SPDX identifier."""

    license: str
    terms: str
    text: str


def _build_templates(spdx_id: str, terms: str, *texts: str) -> list[Template]:
    return [
        Template(spdx_id, terms, text)
        for text in (f"SPDX-License-Identifier: {spdx_id}", *texts)
    ]


def _build_gnu_templates(
    short_name: str, full_name: str, version: str
) -> list[Template]:
    return _build_templates(
        f"{short_name}-{float(version)}",
        "copyleft",
        f"GNU {full_name}, version {version}",
        f"GNU {full_name} v{version}",
        f"licensed under the {short_name}v{version}",
        f"GNU {full_name} as published by the Free Software Foundation, either version {version} of the License",
    )


def _build_creative_commons_templates(
    short_name: str, full_name: str, terms: str
) -> list[Template]:
    return [
        template
        for version in ("3.0", "4.0")
        for template in _build_templates(
            f"CC-{short_name}-{version}",
            terms,
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
            f"creativecommons.org/licenses/{short_name}/{version}",
        )
    ]


_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)

# Short notices, plus the opening words of the official license texts and headers.
TEMPLATES = (
    *_build_templates(
        "MIT",
        "permissive",
        "under the MIT License",
        "the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    *_build_templates(
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "under the Apache 2.0 License",
        "apache.org/licenses/LICENSE-2.0",
    ),
    *_build_templates("BSD-2-Clause", "permissive", "BSD 2-Clause License", _BSD_GRANT),
    *_build_templates(
        "BSD-3-Clause",
        "permissive",
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    *_build_templates(
        "ISC",
        "permissive",
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    *_build_templates(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    *_build_gnu_templates("GPL", "General Public License", "2"),
    *_build_gnu_templates("GPL", "General Public License", "3"),
    *_build_gnu_templates("LGPL", "Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL", "Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL", "Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike", "share_alike"
    ),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "no_derivatives"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    *_build_templates(
        "CC0-1.0",
        "public_domain",
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    *_build_templates(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"),
)
