"""Regular expressions (Java syntax) and word lists used by the secret scanner."""

# Published credential formats, keyed by kind.
SECRET_FORMATS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:\s++[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "github_token": r"gh[pousr]_[A-Za-z0-9]{36,}+",
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "stripe_key": r"[sr]k_live_[A-Za-z0-9]{16,}+",
    "google_api_key": r"AIza[\w-]{35}",
    "web_token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
}
# (prefix, value) patterns for credentials identified by the preceding text, keyed by kind.
PREFIXED_PATTERNS = {
    "assignment": (
        r"""(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|private)[_-]?key)\w{0,20}+"""
        r"""["']?[ \t]{0,8}+[:=][>=]?+[ \t]{0,8}+["']?""",
        r"""[^\s"',;]{6,}+""",
    ),
    "bearer_token": (r"[Bb]earer ", r"[\w.~+/=-]{12,}+"),
    "url_password": (r"://[\w.-]{1,64}+:", r"[^\s/@]{4,256}+(?=@)"),
}
# Any other long token with a digit or an inner uppercase letter, excluding assignment targets.
OPAQUE_TOKEN_PATTERN = (
    r"(?=[\w+/-]{20})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++={0,2}+"
    r"""(?![\w"']*+[ \t]?[:=]|\w)"""
)

# Words that are common in identifiers and placeholders but not in random strings.
DICTIONARY = """
    access account admin api app auth bucket build cache change class client code com config connect
    content context create data default demo dummy element enter env error event example factory
    fake false field file find form get handle here host http index input insert item java key list
    load local login main manage message model module name new none null number object option order
    page param pass path placeholder private process project public query read redacted replace
    request resource response result sample secret self server service session set source src state
    store string test text the this time todo token true type update url user util value version
    view with word your
""".split()
# The most frequent letter bigrams in English.
COMMON_BIGRAMS = """
    th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co
    me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur
""".split()

# Classifier features matched against the text surrounding a candidate.
CONTEXT_PATTERNS = {
    "near_credential": r"passw|pwd|secret|token|key|credential|auth|bearer|login",
    "near_digest": r"commit|\bsha|md5|checksum|digest|hash|integrity|uuid|\bid\b|revision|etag",
    "near_example": r"\b(?:example|sample|dummy|fake|placeholder|mock)\b(?!\.)",
}
# Classifier features matched against the file path.
PATH_PATTERNS = {
    "in_tests": r"(?:\b|_)(?:tests?|specs?|fixtures?|examples?|mocks?|docs?|readme)(?:\b|_)",
    "in_settings": r"config|settings|credentials|deploy|\.(?:env|ini|ya?ml|properties|pem)$",
    "in_lock_file": r"[.-]lock\b|\.sum$",
}
