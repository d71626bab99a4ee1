"""Tests for translating Spark URIs and Hadoop configuration to PyArrow. No test connects to remote storage.

All buckets, accounts and credentials in this module are fake.
"""

import pickle

import pyarrow.fs
import pytest

from matchlake.sources.files import UnsupportedLocation, hadoop_configuration
from matchlake.sources.task_files import OpenFolder, TaskFolder, resolve_task_folder
from tests.support import read_all_files, settings

BLOB_HOST = "club.blob.core.windows.net"
LAKE_HOST = "club.dfs.core.windows.net"
ACCOUNT = {
    "account_name": "club",
    "blob_storage_authority": ".blob.core.windows.net",
    "dfs_storage_authority": ".dfs.core.windows.net",
}
PROVIDER = "fs.s3a.aws.credentials.provider"
S3A = "org.apache.hadoop.fs.s3a"
KEYS = {
    "fs.s3a.access.key": "id",
    "fs.s3a.secret.key": "hush",
    "fs.s3a.endpoint.region": "eu-west-1",
}
ROLE = {
    PROVIDER: f"{S3A}.auth.AssumedRoleCredentialProvider",
    "fs.s3a.assumed.role.arn": "arn:role",
}

CONNECTABLE_CASES = {
    "keys, of which a bucket's own come first": (
        "s3a://feeds/raw 100%/",
        KEYS
        | {
            "fs.s3a.bucket.feeds.access.key": "own",
            "fs.s3a.bucket.other.secret.key": "no",
        },
        (
            "S3FileSystem",
            "feeds/raw 100%",
            {"access_key": "own", "secret_key": "hush", "region": "eu-west-1"},
        ),
    ),
    "a store of one's own behind a proxy": (
        "s3://feeds",
        KEYS
        | {
            "fs.s3a.endpoint": "store.invalid:9000",
            "fs.s3a.path.style.access": "true",
            "fs.s3a.session.token": "t",
        }
        | {
            "fs.s3a.connection.ssl.enabled": "false",
            "fs.s3a.proxy.host": "proxy.invalid",
            "fs.s3a.proxy.port": "81",
        },
        (
            "S3FileSystem",
            "feeds",
            {
                "access_key": "id",
                "secret_key": "hush",
                "session_token": "t",
                "region": "eu-west-1",
                "scheme": "http",
            }
            | {"endpoint_override": "store.invalid:9000"}
            | {
                "proxy_options": {"host": "proxy.invalid", "scheme": "http", "port": 81}
            },
        ),
    ),
    "an account key": (
        f"wasbs://feeds@{BLOB_HOST}/raw",
        {f"fs.azure.account.key.{BLOB_HOST}": "hush"},
        ("AzureFileSystem", "feeds/raw", ACCOUNT | {"account_key": "hush"}),
    ),
    "a container's token": (
        f"wasbs://feeds@{BLOB_HOST}/raw",
        {f"fs.azure.sas.feeds.{BLOB_HOST}": "sig=hush"},
        ("AzureFileSystem", "feeds/raw", ACCOUNT | {"sas_token": "?sig=hush"}),
    ),
    "a service principal": (
        f"abfss://feeds@{LAKE_HOST}/raw",
        {
            f"fs.azure.account.auth.type.{LAKE_HOST}": "OAuth",
            "fs.azure.account.oauth2.client.id": "app",
        }
        | {"fs.azure.account.oauth2.client.secret": "hush"}
        | {
            "fs.azure.account.oauth2.client.endpoint": "https://login.invalid/us/oauth2/token"
        },
        (
            "AzureFileSystem",
            "feeds/raw",
            ACCOUNT | {"client_id": "app", "client_secret": "hush", "tenant_id": "us"},
        ),
    ),
    "a local folder": ("file:/data/a#b?c", {}, ("LocalFileSystem", "/data/a#b?c", {})),
}

# Just instantiating these file systems would make a network call to resolve a region, token or NameNode.
TRANSLATION_ONLY_CASES = {
    "the machine's own identity": (
        "s3a://feeds/raw",
        {},
        ("S3FileSystem", "feeds/raw", {}),
    ),
    "a role": (
        "s3a://feeds/raw",
        ROLE,
        ("S3FileSystem", "feeds/raw", {"role_arn": "arn:role"}),
    ),
    "no identity": (
        "s3a://feeds",
        {
            PROVIDER: f"{S3A}.AnonymousAWSCredentialsProvider",
            "fs.s3a.endpoint": "s.invalid",
        },
        (
            "S3FileSystem",
            "feeds",
            {
                "anonymous": True,
                "endpoint_override": "s.invalid",
                "force_virtual_addressing": True,
            },
        ),
    ),
    "a project": (
        "gs://feeds/raw",
        {"fs.gs.project.id": "p"},
        ("GcsFileSystem", "feeds/raw", {"project_id": "p"}),
    ),
}


@pytest.mark.parametrize("case", [*CONNECTABLE_CASES, *TRANSLATION_ONLY_CASES])
def test_translates_uri_and_hadoop_config_to_pyarrow_options(spark, case):
    uri, hadoop, expected = (CONNECTABLE_CASES | TRANSLATION_ONLY_CASES)[case]
    with settings(spark, hadoop):
        folder = pickle.loads(pickle.dumps(resolve_task_folder(spark, uri)))
    assert folder == TaskFolder(*expected) and "hush" not in repr(folder)
    if case in CONNECTABLE_CASES:
        assert isinstance(folder.connect(), OpenFolder)


def test_propagates_hdfs_nameservice_failover_config(spark):
    failover_conf = {"dfs.nameservices": "lake", "dfs.ha.namenodes.lake": "one,two"}
    with settings(spark, failover_conf):
        folder = resolve_task_folder(spark, "hdfs://lake/raw")
    assert (folder.system, folder.root) == ("HadoopFileSystem", "/raw")
    assert (folder.options["host"], folder.options["port"]) == ("lake", 0)
    assert failover_conf.items() <= folder.options["extra_conf"].items()


def test_reads_secret_from_credential_provider(spark, tmp_path):
    keystore_conf = {
        "hadoop.security.credential.provider.path": f"localjceks://file{tmp_path}/vault.jceks"
    }
    with settings(spark, KEYS | keystore_conf):
        provider_factory = (
            spark._jvm.org.apache.hadoop.security.alias.CredentialProviderFactory
        )
        provider = provider_factory.getProviders(hadoop_configuration(spark))[0]
        provider.createCredentialEntry(
            "fs.s3a.secret.key", spark._jvm.java.lang.Character.toChars(ord("k"))
        )
        provider.flush()
        assert (
            resolve_task_folder(spark, "s3a://feeds/raw").options["secret_key"] == "k"
        )


@pytest.mark.parametrize(
    ("uri", "hadoop", "reason"),
    [
        ("oss://feeds/raw", {}, "They can under file, hdfs"),
        ("s3a://feeds/raw", {"fs.s3a.encryption.algorithm": "SSE-KMS"}, "SSE-KMS"),
        (
            "s3a://feeds/raw",
            {PROVIDER: f"com.example.Vault, {S3A}.SimpleAWSCredentialsProvider"},
            "from Vault",
        ),
        ("s3a://feeds/raw", ROLE | KEYS, "without access keys"),
        ("wasbs://feeds/raw", {}, "container@account"),
        (
            f"wasbs://feeds@{BLOB_HOST}/raw",
            {f"fs.azure.account.keyprovider.{BLOB_HOST}": "a.Script"},
            "a.Script",
        ),
        (
            f"abfss://feeds@{LAKE_HOST}/raw",
            {"fs.azure.account.auth.type": "Custom"},
            "Custom",
        ),
        (
            "gs://feeds/raw",
            {"google.cloud.auth.service.account.json.keyfile": "/key.json"},
            "key file",
        ),
    ],
)
def test_rejects_unsupported_uri_or_config(spark, uri, hadoop, reason):
    with settings(spark, hadoop), pytest.raises(UnsupportedLocation, match=reason):
        resolve_task_folder(spark, uri)


@pytest.mark.parametrize("can_rename", [True, False])
def test_file_write_is_atomic(tmp_path, can_rename):
    def interrupted_stream():
        yield b"half"
        raise ConnectionError

    folder = OpenFolder(pyarrow.fs.LocalFileSystem(), str(tmp_path), can_rename)
    with pytest.raises(ConnectionError):
        folder.write("a/b.gz", interrupted_stream(), "first")
    assert folder.size("a/b.gz") is None
    folder.write("a/b.gz", [b"who", b"le"], "first")
    assert (
        read_all_files(tmp_path) == {"a/b.gz": b"whole"} and folder.size("a/b.gz") == 5
    )
