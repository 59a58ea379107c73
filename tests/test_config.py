from paylake.config import LedgerConfig
from paylake.functions.rules import parse_allow_list
from paylake.streaming.bronze import topic_options


def test_settings_from_environment():
    cfg = LedgerConfig.from_env({"ENV": "prod", "ALLOWED_CURRENCIES": "usd, eur", "KAFKA_TOPIC": "tx"})
    assert cfg.root == "data/prod" and cfg.bronze == "data/prod/bronze/transactions"
    assert cfg.checkpoint("silver") == "data/prod/checkpoints/silver"
    assert parse_allow_list(cfg.allowed_currencies) == ["USD", "EUR"]
    assert LedgerConfig.from_env({"DATA_ROOT": "/lake"}).gold_aggregates == "/lake/gold/aggregates_daily"


def test_topic_source_reads_from_earliest_and_tolerates_lost_offsets():
    opts = topic_options(LedgerConfig(root="/lake", topic_servers="b:9092", topic="tx"))
    assert opts["subscribe"] == "tx" and opts["kafka.bootstrap.servers"] == "b:9092"
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"


def test_allow_list_parsing():
    assert parse_allow_list(" usd, ARS ,eur,,") == ["USD", "ARS", "EUR"]
    assert parse_allow_list("") == []
    assert parse_allow_list(None) == ["USD", "ARS", "EUR"]


def test_inspection_commands_print_reports(spark, sf001, capsys):
    import os

    from paylake.__main__ import main

    main(["profile", os.path.join(sf001, "tx_silver.parquet"), "--rows", "5"])
    out = capsys.readouterr().out
    assert "schema" in out and "transaction_id" in out
    main(["decode", os.path.join(sf001, "tx_messages.parquet"), "--rows", "3"])
    assert "is_json" in capsys.readouterr().out
