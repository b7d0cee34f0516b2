"""HMAC request signing for the participant API."""

import hashlib
import hmac
import secrets
import time
from dataclasses import dataclass, field
from string import ascii_letters

# Nonce length and encoding that the API requires for signed requests.
NONCE_LETTERS = 15
SIGNING_ENCODING = "latin-1"


@dataclass(frozen=True)
class Credentials:
    """API credentials. The secret is excluded from ``repr``."""

    api_key: str
    secret: str = field(repr=False)

    @property
    def key(self) -> bytes:
        return self.secret.encode(SIGNING_ENCODING)

    def signature(self, timestamp: int, nonce: str) -> str:
        return hmac.new(
            self.key, f"{timestamp}{nonce}".encode(SIGNING_ENCODING), hashlib.sha256
        ).hexdigest()

    def sign(self) -> dict[str, str]:
        """Return single-use authentication parameters with the current timestamp and a new nonce."""
        timestamp = int(time.time())
        nonce = "".join(secrets.choice(ascii_letters) for _ in range(NONCE_LETTERS))
        return {
            "api_key": self.api_key,
            "nonce": nonce,
            "timestamp": str(timestamp),
            "signature": self.signature(timestamp, nonce),
        }
