"""Direct file access from Spark tasks, using the same locations and credentials as Spark.

Python tasks cannot call Hadoop file systems, so they use PyArrow file systems, whose schemes and options differ.
``resolve_task_folder`` resolves a location once on the driver and rejects any that it cannot fully map to PyArrow.
"""

import posixpath
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from matchlake.runtime import register_module_by_value
from matchlake.sources.files import Folder, UnsupportedLocation, hadoop_configuration

register_module_by_value(__name__)

_BUFFER_BYTES = 2**20

# Class name prefixes of the Hadoop S3 credential providers that have a PyArrow equivalent.
_S3_PROVIDERS = (
    "AnonymousAWS",
    "AssumedRole",
    "Container",
    "Default",
    "EnvironmentVariable",
    "IAMInstance",
    "InstanceProfile",
    "Profile",
    "SimpleAWS",
    "TemporaryAWS",
    "WebIdentityToken",
)


class OpenFolder:
    """A task's connection to a folder. File names passed to its methods are relative to that folder."""

    def __init__(
        self, files: pyarrow.fs.FileSystem, root: str, can_rename: bool = True
    ):
        self._files = files
        self._root = root
        self._can_rename = can_rename

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the file does not exist. Does not list the folder."""
        return self._files.get_file_info(f"{self._root}/{name}").size

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{name}")

    def write(
        self, name: str, chunks: Iterable[bytes | pa.Buffer], attempt: str
    ) -> None:
        """Write to a hidden temporary file unique to this ``attempt``, then move it into place once complete."""
        folder, file_name = posixpath.split(f"{self._root}/{name}")
        temp_path = f"{folder}/.{file_name}.{attempt}"
        target_path = f"{folder}/{file_name}"
        if self._files.type_name == "local":
            self._files.create_dir(folder)
        with self._files.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        if self._can_rename:
            self._files.move(temp_path, target_path)
        else:
            self._files.copy_file(temp_path, target_path)
            self._files.delete_file(temp_path)


@dataclass(frozen=True)
class TaskFolder:
    """Connection details for a folder: the PyArrow file ``system`` name, its ``options`` and the ``root`` path."""

    system: str
    root: str
    options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def connect(self) -> OpenFolder:
        options = dict(self.options)
        if self.system == "S3FileSystem" and not options.keys() & {
            "region",
            "endpoint_override",
        }:
            options["region"] = pyarrow.fs.resolve_s3_region(
                self.root.partition("/")[0]
            )
        # Azure storage accounts without a hierarchical namespace do not support renames.
        return OpenFolder(
            getattr(pyarrow.fs, self.system)(**options),
            self.root,
            self.system != "AzureFileSystem",
        )


class _HadoopSettings:
    """The session's Hadoop configuration, including values stored in a credential provider."""

    def __init__(self, spark: SparkSession):
        self._configuration = hadoop_configuration(spark)
        self._as_text = spark._jvm.java.lang.String.copyValueOf

    def first(self, *keys: str) -> str | None:
        """Return the first non-empty value among ``keys``, or ``None``."""
        values = (self._configuration.getPassword(key) for key in keys)
        return next(
            filter(
                None,
                (self._as_text(value).strip() for value in values if value is not None),
            ),
            None,
        )

    def starting_with(self, prefix: str) -> dict[str, str]:
        return {
            prefix + key: value
            for key, value in self._configuration.getPropsWithPrefix(prefix).items()
        }


def _drop_empty_options(**options: object) -> dict[str, object]:
    return {name: value for name, value in options.items() if value}


def _resolve_local_folder(
    authority: str, path: str, settings: _HadoopSettings
) -> TaskFolder:
    return TaskFolder("LocalFileSystem", path)


def _resolve_hdfs_folder(
    authority: str, path: str, settings: _HadoopSettings
) -> TaskFolder:
    host, _, port = authority.partition(":")
    options = {
        "host": host or "default",
        "port": int(port or 0),
        "extra_conf": settings.starting_with("dfs."),
    }
    return TaskFolder(
        "HadoopFileSystem",
        path,
        options | {"replication": int(settings.first("dfs.replication") or 3)},
    )


def _resolve_s3_folder(bucket: str, path: str, settings: _HadoopSettings) -> TaskFolder:
    def get_setting(name: str) -> str | None:
        return settings.first(f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}")

    # S3 applies AES256 to every object by default.
    encryption = get_setting("encryption.algorithm") or get_setting(
        "server-side-encryption-algorithm"
    )
    if encryption not in (None, "AES256"):
        raise UnsupportedLocation(
            f"Tasks cannot ask for {encryption}. Make it the default of the bucket {bucket}."
        )
    providers = re.findall(
        r"(\w+)\s*(?:,|$)", get_setting("aws.credentials.provider") or ""
    )
    if unsupported := [
        provider for provider in providers if not provider.startswith(_S3_PROVIDERS)
    ]:
        raise UnsupportedLocation(
            f"Tasks cannot get credentials for the bucket {bucket} from {unsupported[0]}."
        )
    credentials = _drop_empty_options(
        access_key=get_setting("access.key"),
        secret_key=get_setting("secret.key"),
        session_token=get_setting("session.token"),
    )
    if providers == ["AnonymousAWSCredentialsProvider"]:
        credentials = {"anonymous": True}
    elif "AssumedRoleCredentialProvider" in providers:
        if credentials:
            raise UnsupportedLocation(
                f"Tasks can assume a role for the bucket {bucket} only without access keys."
            )
        credentials = _drop_empty_options(
            role_arn=get_setting("assumed.role.arn"),
            external_id=get_setting("assumed.role.external.id"),
        )
    endpoint = get_setting("endpoint")
    proxy = _drop_empty_options(host=get_setting("proxy.host"))
    if proxy:
        scheme, port = (
            ("https", 443)
            if get_setting("proxy.ssl.enabled") == "true"
            else ("http", 80)
        )
        proxy |= {"scheme": scheme, "port": int(get_setting("proxy.port") or port)}
        proxy |= _drop_empty_options(
            username=get_setting("proxy.username"),
            password=get_setting("proxy.password"),
        )
    connection_options = _drop_empty_options(
        region=get_setting("endpoint.region"),
        endpoint_override=endpoint,
        force_virtual_addressing=endpoint
        and get_setting("path.style.access") != "true",
        scheme=get_setting("connection.ssl.enabled") == "false" and "http",
        proxy_options=proxy,
    )
    return TaskFolder("S3FileSystem", bucket + path, credentials | connection_options)


def _resolve_azure_folder(
    authority: str, path: str, settings: _HadoopSettings
) -> TaskFolder:
    container, _, host = authority.partition("@")
    if host.count(".") < 2:
        raise UnsupportedLocation(
            f"{authority} is not of the form container@account.blob.core.windows.net."
        )
    account, _, endpoint_suffix = host.split(".", 2)

    def get_setting(name: str) -> str | None:
        return settings.first(f"fs.azure.{name}.{host}", f"fs.azure.{name}")

    if provider := get_setting("account.keyprovider") or get_setting(
        "sas.token.provider.type"
    ):
        raise UnsupportedLocation(
            f"Tasks cannot get credentials for the account {account} from {provider}."
        )
    token = get_setting(f"sas.{container}") or get_setting("sas.fixed.token")
    auth_type = get_setting("account.auth.type") or ("SAS" if token else "SharedKey")
    credentials_by_type = {
        "SharedKey": _drop_empty_options(account_key=get_setting("account.key")),
        "SAS": _drop_empty_options(sas_token=token and f"?{token.lstrip('?')}"),
        "OAuth": _drop_empty_options(
            client_id=get_setting("account.oauth2.client.id"),
            client_secret=get_setting("account.oauth2.client.secret"),
            tenant_id=urlparse(get_setting("account.oauth2.client.endpoint") or "")
            .path.strip("/")
            .partition("/")[0],
        ),
    }
    if auth_type not in credentials_by_type:
        raise UnsupportedLocation(
            f"Tasks cannot sign in to the account {account} by the method {auth_type}."
        )
    endpoints = {
        f"{service}_storage_authority": f".{service}.{endpoint_suffix}"
        for service in ("blob", "dfs")
    }
    return TaskFolder(
        "AzureFileSystem",
        container + path,
        {"account_name": account} | endpoints | credentials_by_type[auth_type],
    )


def _resolve_gcs_folder(
    bucket: str, path: str, settings: _HadoopSettings
) -> TaskFolder:
    if settings.first(
        *(
            f"{prefix}.auth.service.account.json.keyfile"
            for prefix in ("fs.gs", "google.cloud")
        )
    ):
        raise UnsupportedLocation(
            f"Tasks reach the bucket {bucket} by default credentials, not by a key file."
        )
    return TaskFolder(
        "GcsFileSystem",
        bucket + path,
        _drop_empty_options(project_id=settings.first("fs.gs.project.id")),
    )


_RESOLVERS_BY_SCHEME = {
    "file": _resolve_local_folder,
    "hdfs": _resolve_hdfs_folder,
    "gs": _resolve_gcs_folder,
    **dict.fromkeys(["s3", "s3a", "s3n"], _resolve_s3_folder),
    **dict.fromkeys(["abfs", "abfss", "wasb", "wasbs"], _resolve_azure_folder),
}


def resolve_task_folder(spark: SparkSession, uri: str) -> TaskFolder:
    """Resolve a ``Folder.uri`` to a ``TaskFolder``, or raise ``UnsupportedLocation``.

    Credentials are serialized with the tasks.
    """
    if uri.startswith("viewfs:"):
        uri = Folder(spark, uri).mount_target()
    # Hadoop paths are not URL-encoded, so ``#``, ``?`` and ``%`` are literal characters.
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*?)/?", uri, re.DOTALL
    ).groups("")
    if scheme not in _RESOLVERS_BY_SCHEME:
        raise UnsupportedLocation(
            f"Tasks cannot open files under {uri}. They can under {', '.join(_RESOLVERS_BY_SCHEME)}."
        )
    return _RESOLVERS_BY_SCHEME[scheme](authority, path, _HadoopSettings(spark))
