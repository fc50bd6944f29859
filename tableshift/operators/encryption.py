"""Column encryption: backfill, auditing, search tokens and key rotation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tableshift.functions.crypto import Secret, decrypt, encrypt, search_token
from tableshift.operators.frames import evaluate_once, update_where


def encrypt_column(
    df: DataFrame, plain_col: str, cipher_col: str, key: Secret
) -> DataFrame:
    """Add the encrypted column or backfill its nulls. Existing ciphertext is left unchanged."""
    encrypted = encrypt(col(plain_col), key)
    return df.withColumn(
        cipher_col,
        coalesce(cipher_col, encrypted) if cipher_col in df.columns else encrypted,
    )


def decrypt_column(
    df: DataFrame, cipher_col: str, plain_col: str, key: Secret
) -> DataFrame:
    """Add the plaintext column, which is null if the ciphertext is null or cannot be decrypted."""
    return df.withColumn(plain_col, decrypt(col(cipher_col), key).cast("string"))


def ciphertext_status(plain_col: str, cipher_col: str, decrypted_col: str) -> Column:
    """Classify a stored ciphertext as missing, clear (unencrypted), unreadable, mismatch or ok."""
    return (
        when(isnull(cipher_col), "missing")
        .when(col(cipher_col) == col(plain_col).cast("binary"), "clear")
        .when(isnull(decrypted_col), "unreadable")
        .when(col(decrypted_col).eqNullSafe(col(plain_col)), "ok")
        .otherwise("mismatch")
    )


def repair_ciphertext(
    df: DataFrame, plain_col: str, cipher_col: str, key: Secret
) -> DataFrame:
    """Re-encrypt the plaintext unless the ciphertext is ok; add the prior status as ``verdict``."""
    decrypted_df = decrypt_column(df, cipher_col, "_content", key)
    status_df = decrypted_df.withColumn(
        "verdict", ciphertext_status(plain_col, cipher_col, "_content")
    )
    updates = {cipher_col: encrypt(col(plain_col), key)}
    return update_where(status_df, col("verdict") != "ok", updates).drop("_content")


def rotate_key(
    df: DataFrame, cipher_col: str, old_key: Secret, new_key: Secret
) -> DataFrame:
    """Re-encrypt values from the old key to the new key, and add each row's ``outcome``.

    The outcome is rotated, missing, current or unreadable. Only rotated values are changed.
    """
    if old_key == new_key:
        raise ValueError("the new key equals the old one")
    decrypted_df = df.withColumn("_content", decrypt(col(cipher_col), old_key))
    outcome = (
        when(isnotnull("_content"), "rotated")
        .when(isnull(cipher_col), "missing")
        .when(decrypt(col(cipher_col), new_key).isNotNull(), "current")
        .otherwise("unreadable")
    )
    reencrypted = coalesce(encrypt(col("_content"), new_key), cipher_col)
    return decrypted_df.withColumns({"outcome": outcome, cipher_col: reencrypted}).drop(
        "_content"
    )


def build_search_tokens(
    df: DataFrame, cipher_col: str, key: Secret, index_key: Secret
) -> DataFrame:
    """Return ``id`` and ``search_token`` per decryptable row. Plaintext never leaves its task."""
    token = search_token(decrypt(col(cipher_col), key), index_key)
    tokens = df.select("id", evaluate_once(token).alias("search_token"))
    return tokens.filter("search_token IS NOT NULL")
