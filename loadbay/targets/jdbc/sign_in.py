"""Database authentication methods and the JDBC connection properties they require.

The platform is responsible for providing tokens and keytabs. Secrets never appear in a `repr`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from loadbay.errors import InvalidOption

SETTING_PREFIX = "spark.loadbay.signIn."
CERTIFICATE_HOST_PROPERTY = "hostNameInCertificate"

# Maps each method to its required credential keys and the fixed connection properties that enable it.
AUTH_METHODS = {
    "token": (("accessToken",), {}),
    "directory_password": (
        ("user", "password"),
        {"authentication": "ActiveDirectoryPassword"},
    ),
    "key_file": (
        ("principal", "keytab"),
        {"integratedSecurity": "true", "authenticationScheme": "JavaKerberos"},
    ),
}


@dataclass(frozen=True)
class JdbcAuth:
    """JDBC authentication settings. The "platform" method sends no credentials and uses the job's identity."""

    method: str
    properties: Mapping[str, str] = field(repr=False)

    @classmethod
    def of(cls, **credentials: str) -> JdbcAuth:
        """Infer the method from the credentials. Encryption and certificate validation are always enabled."""
        properties = {"encrypt": "true", "trustServerCertificate": "false"}
        if CERTIFICATE_HOST_PROPERTY in credentials:
            properties[CERTIFICATE_HOST_PROPERTY] = credentials.pop(
                CERTIFICATE_HOST_PROPERTY
            )
        if not credentials:
            return cls("platform", properties)
        for method, (required_keys, method_properties) in AUTH_METHODS.items():
            if set(credentials) == set(required_keys):
                return cls(method, {**properties, **method_properties, **credentials})
        choices = "; ".join(
            " and ".join(required_keys) for required_keys, _ in AUTH_METHODS.values()
        )
        raise InvalidOption(min(credentials), f"give exactly one of: {choices}")

    @classmethod
    def from_session(cls, spark: SparkSession) -> JdbcAuth:
        """Read credentials from Spark config keys such as `spark.loadbay.signIn.accessToken`."""
        keys = [
            CERTIFICATE_HOST_PROPERTY,
            *(
                key
                for required_keys, _ in AUTH_METHODS.values()
                for key in required_keys
            ),
        ]
        values = {key: spark.conf.get(SETTING_PREFIX + key, None) for key in keys}
        return cls.of(**{key: value for key, value in values.items() if value})
