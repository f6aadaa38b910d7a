"""Table specifications of the store: typed columns, natural keys, required columns,
parent links and load defaults.

A spec is what the loader checks a raw batch against. Parquet enforces none of
these rules itself, so the load jobs (``draftlake.plans.loading``) do: required
columns and parent keys reject rows, the natural key keeps the first valid row in
source order, and defaults fill only columns the source does not have at all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

ROLES = ("top", "jungle", "mid", "adc", "support")
TEAMS = (100, 200)
METRICS = ("gold", "level", "xp", "cs")

# Default values of the store's columns, applied only when a source omits the column.
NOW = "now"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: str                      # stored columns, as a Spark DDL string, in order
    key: tuple[str, ...] = ()         # natural key; empty for keyless tables
    required: tuple[str, ...] = ()    # rejected when null (key columns are added below)
    parent: tuple[str, str, str] | None = None   # (column, parent table, parent column)
    order: str = "id"                 # source-order column of the raw table
    new_ids: bool = True              # stored rows receive new dense ids
    nullable_key: bool = False        # rows with a null key never conflict
    defaults: dict = field(default_factory=dict)
    unsourced: tuple[str, ...] = ()   # columns the raw tables do not carry; a fuller source may

    @property
    def column_names(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.columns.split(",")]

    @property
    def source_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in self.unsourced]

    @property
    def required_columns(self) -> list[str]:
        keys = () if self.nullable_key else self.key
        out: list[str] = []
        for c in (*keys, *self.required):
            if c not in out:
                out.append(c)
        return out


def _slots() -> str:
    return ", ".join(f"team_{t}_{r}_{m} int" for m in METRICS for t in TEAMS for r in ROLES)


MATCHES = TableSpec(
    "matches",
    "match_id string, game_creation bigint, game_duration int, game_version string, queue_id int, "
    "map_id int, game_mode string, game_type string, team_100_win smallint, "
    "team_100_early_surrendered smallint, team_200_early_surrendered smallint, "
    "collected_at timestamp_ntz, region string, source_elo string",
    key=("match_id",), order="row_seq", new_ids=False,
    defaults={"queue_id": 420, "team_100_early_surrendered": 0, "team_200_early_surrendered": 0,
              "collected_at": NOW},
)

TEAM_STATS = TableSpec(
    "team_stats",
    "id bigint, match_id string, team_id int, first_blood smallint, first_tower smallint, "
    "first_inhibitor smallint, first_dragon smallint, first_rift_herald smallint, first_baron smallint, "
    "dragon_kills int, baron_kills int, tower_kills int, inhibitor_kills int, rift_herald_kills int, "
    + ", ".join(f"ban_{i}_champion_id int" for i in range(1, 6)) + ", "
    + ", ".join(f"ban_{i}_name string" for i in range(1, 6)),
    key=("match_id", "team_id"), parent=("match_id", "matches", "match_id"),
    defaults={c: 0 for c in ("dragon_kills", "baron_kills", "tower_kills", "inhibitor_kills",
                             "rift_herald_kills")},
)

PLAYER_COUNTERS = (
    "kills", "deaths", "assists", "total_damage_dealt", "total_damage_to_champions",
    "total_damage_taken", "true_damage_dealt", "physical_damage_dealt", "magic_damage_dealt",
    "gold_earned", "total_minions_killed", "neutral_minions_killed", "vision_score", "wards_placed",
    "wards_killed", "vision_wards_bought", "enemy_champion_immobilizations",
)

PLAYER_RATES = ("damage_per_minute", "damage_taken_percentage", "gold_per_minute", "team_damage_percentage",
                "kill_participation", "kda")

PLAYER_STATS = TableSpec(
    "player_stats",
    "id bigint, match_id string, team_id int, position string, champion_id int, champion_name string, "
    "champ_level int, summoner_1_id int, summoner_2_id int, "
    + ", ".join(f"{c} int" for c in PLAYER_COUNTERS)
    + ", first_blood_kill smallint, first_tower_kill smallint, turret_kills int, inhibitor_kills int, "
    "largest_killing_spree int, largest_multi_kill int, killing_sprees int, double_kills int, "
    "triple_kills int, quadra_kills int, penta_kills int, "
    + ", ".join(f"{c} float" for c in PLAYER_RATES) + ", lane_minions_first_10_min int, "
    "turret_plates_taken int, solo_kills int, puuid string, riot_id_name string, "
    "riot_id_tagline string, summoner_1_name string, summoner_2_name string",
    key=("match_id", "team_id", "position"), required=("champion_id",),
    parent=("match_id", "matches", "match_id"),
    defaults={"enemy_champion_immobilizations": 0}, unsourced=PLAYER_RATES,
)

MATCH_TIMELINE = TableSpec(
    "match_timeline",
    "id bigint, match_id string, minute int, team_100_gold int, team_200_gold int, gold_diff int, " + _slots(),
    key=("match_id", "minute"), parent=("match_id", "matches", "match_id"),
    unsourced=("team_100_gold", "team_200_gold", "gold_diff"),
)

MATCH_EVENTS = TableSpec(
    "match_events",
    "id bigint, match_id string, event_type string, timestamp_ms int, minute int, killer_id int, victim_id int, "
    "killer_team_id int, monster_type string, monster_subtype string, building_type string, "
    "lane_type string, tower_type string, team_id int",
    required=("match_id", "event_type", "timestamp_ms"), parent=("match_id", "matches", "match_id"),
    unsourced=("minute",),
)

CHAMPION_MASTERY = TableSpec(
    "champion_mastery",
    "id bigint, puuid string, champion_id int, champion_level int, champion_points int, "
    "last_play_time bigint, tokens_earned int, updated_at timestamp_ntz",
    key=("puuid", "champion_id"), defaults={"tokens_earned": 0, "updated_at": NOW},
)

SUMMONERS = TableSpec(
    "summoners",
    "puuid string, riot_id_name string, riot_id_tagline string, current_tier string, "
    "current_rank string, current_lp int, total_games_tracked int, first_seen_at timestamp_ntz, "
    "last_seen_at timestamp_ntz, last_updated_at timestamp_ntz",
    key=("puuid",), order="row_seq", new_ids=False,
    defaults={"total_games_tracked": 0, "first_seen_at": NOW, "last_seen_at": NOW, "last_updated_at": NOW},
    unsourced=("total_games_tracked", "first_seen_at", "last_seen_at"),
)

SUMMONER_ELO_HISTORY = TableSpec(
    "summoner_elo_history",
    "id bigint, puuid string, patch string, tier string, rank string, lp int, recorded_at timestamp_ntz",
    key=("puuid", "patch"), parent=("puuid", "summoners", "puuid"), defaults={"recorded_at": NOW},
)

COLLECTION_PROGRESS = TableSpec(
    "collection_progress",
    "id bigint, puuid string, processed_at timestamp_ntz",
    key=("puuid",), nullable_key=True, defaults={"processed_at": NOW},
)

_PAIR_DEFAULTS = {"games_played": 0, "wins": 0, "region": "kr", "tier": "diamond_plus",
                  "source": "opgg", "updated_at": NOW}

CHAMPION_SYNERGIES = TableSpec(
    "champion_synergies",
    "id bigint, champion_id int, champion_name string, ally_champion_id int, ally_champion_name string, "
    "role string, ally_role string, games_played int, wins int, winrate float, region string, "
    "tier string, patch string, source string, updated_at timestamp_ntz",
    required=("champion_id", "champion_name", "ally_champion_id", "ally_champion_name", "role",
              "ally_role"),
    defaults=_PAIR_DEFAULTS,
)

CHAMPION_MATCHUPS = TableSpec(
    "champion_matchups",
    "id bigint, champion_id int, champion_name string, enemy_champion_id int, "
    "enemy_champion_name string, role string, games_played int, wins int, winrate float, "
    "gold_diff float, kill_diff float, region string, tier string, patch string, source string, "
    "updated_at timestamp_ntz",
    required=("champion_id", "champion_name", "enemy_champion_id", "enemy_champion_name", "role"),
    defaults=_PAIR_DEFAULTS,
)

PATCHES = TableSpec(
    "patches",
    "patch string, release_date date, data_dragon_version string, notes_url string, created_at timestamp_ntz",
    key=("patch",), order="row_seq", new_ids=False, defaults={"created_at": NOW},
)

CHAMPION_PATCH_STATS = TableSpec(
    "champion_patch_stats",
    "id bigint, champion_id int, patch string, games_played int, wins int, bans int, winrate float, "
    "pickrate float, banrate float, top_games int, jungle_games int, mid_games int, adc_games int, "
    "support_games int, updated_at timestamp_ntz, opgg_winrate float, opgg_pickrate float, "
    "opgg_banrate float, opgg_tier string, opgg_updated_at timestamp_ntz",
    key=("champion_id", "patch"),
    defaults={c: 0 for c in ("games_played", "wins", "bans", *(f"{r}_games" for r in ROLES))} | {"updated_at": NOW},
)

COLLECTION_STATS = TableSpec("collection_stats", "key string, value string", key=("key",),
                             order="row_seq", new_ids=False)

SUMMONER_ROLE_STATS = TableSpec("summoner_role_stats",
                                "id bigint, puuid string, role string, games int, wins int",
                                key=("puuid", "role"), defaults={"games": 0, "wins": 0})

# Raw source tables, parents before children: the order a full load runs in.
LOAD_ORDER = (MATCHES, TEAM_STATS, PLAYER_STATS, MATCH_TIMELINE, MATCH_EVENTS, CHAMPION_MASTERY,
              SUMMONERS, SUMMONER_ELO_HISTORY, COLLECTION_PROGRESS, CHAMPION_SYNERGIES,
              CHAMPION_MATCHUPS)

# Every table of the store.
ALL_TABLES = (*LOAD_ORDER, PATCHES, CHAMPION_PATCH_STATS, COLLECTION_STATS, SUMMONER_ROLE_STATS)

SPECS = {s.name: s for s in ALL_TABLES}

RAW_TABLES = tuple(s.name for s in LOAD_ORDER) + ("match_payloads",)


def slot_column(team: int, role: str, metric: str) -> str:
    return f"team_{team}_{role}_{metric}"
