"""Chat logs with tool use to canonical JSON records. All steps are native.

A turn has a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. An ``assistant`` text may hold calls, and a
``tool`` text results::

    <tool_call>{"id": "b", "name": "sum_up", "arguments": {"words": 20}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": "..."}</tool_result>

Each turn is cut into messages. The calls of a turn are sorted so that none comes before one that it depends on, and
each result is joined to its call by id and moved right behind it. Nothing is dropped: a message that cannot be
linked or checked stays where it is and carries its ``errors``. Unknown keys of a block go into ``extra``, and a block
with a number that canonical JSON would round is also kept ``raw``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.llm.frames import digest, with_running_total
from shelfpress.llm.json_schema import canonical, find_violations
from shelfpress.llm.text import WHITESPACE, let
from shelfpress.operators.lookup import salted_join
from shelfpress.workspace import stage

# A block that is never closed runs to the end of its text.
_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_TOOL_RESULT_PATTERN = r"(?s)<tool_result>(.*?)(?:</tool_result>|\z)"
_MESSAGE_FIELDS = {
    "kind": "string",
    "json": "string",
    "id": "string",
    "name": "string",
    "arguments": "string",
    "needs": "array<string>",
    "errors": "array<string>",
}
_MESSAGE_KEY = ["number", "conversation", "slot"]
# Steps over strings and plain numbers. Group 1 is a number with an exponent or with over 38 digits.
_RISKY_NUMBER_PATTERN = (
    r'(?s)"(?:[^"\\]++|\\.)*+"|(\d[\d.]*+[eE][+-]?\d++|\d[\d.]{38,}+)|\d[\d.]*+'
)


def _sorted_struct(**fields: Column) -> Column:
    return F.struct(*(fields[name].alias(name) for name in sorted(fields)))


def _message_json(**members: Column) -> Column:
    return F.to_json(
        _sorted_struct(role=F.col("role"), **members), {"ignoreNullFields": "false"}
    )


def _message_struct(kind: str, error: Column, **fields: Column) -> Column:
    fields |= {"kind": F.lit(kind), "errors": F.array_compact(F.array(error))}
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(kind).alias(name)
            for name, kind in _MESSAGE_FIELDS.items()
        )
    )


def _text_message(content: Column, error: str | None = None) -> Column:
    return _message_struct("text", F.lit(error), json=_message_json(content=content))


def _loses_precision(json: Column) -> Column:
    def digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, r"[eE].*|\.", ""), F.lit("0"))

    numbers = F.array_remove(
        F.regexp_extract_all(json, F.lit(_RISKY_NUMBER_PATTERN)), ""
    )
    return F.exists(
        numbers,
        lambda number: digits(number) != digits(canonical(F.try_parse_json(number))),
    )


def _parse_block(
    block: Column, known: list[str], read: Callable[[Column], Column]
) -> Column:
    """Apply ``read`` to a struct of the block's ``value``, its ``extra`` members, and its ``raw`` text if need be."""

    def parts(value: Column) -> Column:
        extra = F.map_filter(
            F.try_variant_get(value, "$", "map<string, variant>"),
            lambda key, _: ~key.isin(known),
        )
        inexact = _loses_precision(
            F.concat_ws(" ", block, F.try_variant_get(value, "$.arguments", "string"))
        )
        return _sorted_struct(value=value, extra=extra, raw=F.when(inexact, block))

    return let(let(F.try_parse_json(block), parts), read)


def _tool_message(
    kind: str, parsed: Column, members: dict[str, Column], **fields: Column
) -> Column:
    extra, raw = parsed["extra"], parsed["raw"]
    unusual = F.when(
        (F.size(extra) > 0) | raw.isNotNull(),
        _message_json(extra=extra, raw=raw, **members),
    )
    return _message_struct(
        kind,
        F.when(raw.isNotNull(), "inexact_number"),
        json=unusual.otherwise(_message_json(**members)),
        **fields,
    )


def _parse_tool_call(block: Column) -> Column:
    def request(call: Column) -> Column:
        call_id, name = (
            F.try_variant_get(call, path, "string") for path in ("$.id", "$.name")
        )
        # Some logs give the arguments as a string of JSON.
        arguments = F.try_parse_json(
            F.coalesce(F.try_variant_get(call, "$.arguments", "string"), F.lit("{}"))
        )
        listed = F.try_variant_get(call, "$.depends_on", "array<string>")
        single = F.array(F.try_variant_get(call, "$.depends_on", "string"))
        needs = F.sort_array(
            F.array_distinct(F.array_compact(F.coalesce(listed, single)))
        )
        return _sorted_struct(
            id=call_id, name=name, arguments=arguments, depends_on=needs
        )

    def read(parsed: Column) -> Column:
        def message(call: Column) -> Column:
            named = {
                "id": call["id"],
                "name": call["name"],
                "needs": call["depends_on"],
            }
            whole = _tool_message(
                "call",
                parsed,
                {"tool_call": call},
                arguments=canonical(call["arguments"]),
                **named,
            )
            complete = (
                call["id"].isNotNull()
                & call["name"].isNotNull()
                & call["arguments"].isNotNull()
            )
            return F.when(complete, whole).otherwise(
                _text_message(block, "malformed_call")
            )

        return let(request(parsed["value"]), message)

    return _parse_block(block, ["id", "name", "arguments", "depends_on"], read)


def _parse_tool_result(block: Column) -> Column:
    def read(parsed: Column) -> Column:
        call_id = F.try_variant_get(parsed["value"], "$.id", "string")
        content = F.try_variant_get(parsed["value"], "$.content", "variant")
        message = _tool_message(
            "result", parsed, {"tool_call_id": call_id, "content": content}, id=call_id
        )
        return F.when(call_id.isNotNull(), message).otherwise(
            _text_message(block, "malformed_result")
        )

    return _parse_block(block, ["id", "content"], read)


def _topological_sort(calls: Column) -> Column:
    """Kahn's order: again and again, the calls that need none of those still waiting. A cycle leaves some stuck."""

    def release(state: Column, _: Column) -> Column:
        def split(waiting_ids: Column) -> Column:
            ready = F.filter(state["waiting"], lambda call: ~blocked(call, waiting_ids))
            rest = F.filter(state["waiting"], lambda call: blocked(call, waiting_ids))
            return _sorted_struct(
                done=F.concat(state["done"], ready),
                waiting=rest,
                before=F.size(waiting_ids),
            )

        return F.when(F.size(state["waiting"]) == state["before"], state).otherwise(
            let(state["waiting"]["id"], split)
        )

    def blocked(call: Column, waiting_ids: Column) -> Column:
        return F.coalesce(F.arrays_overlap(call["needs"], waiting_ids), F.lit(False))

    def stuck(call: Column) -> Column:
        return call.withField(
            "errors", F.array_append(call["errors"], "dependency_cycle")
        )

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.transform(state["waiting"], stuck))

    return F.aggregate(
        calls,
        _sorted_struct(done=F.slice(calls, 1, 0), waiting=calls, before=F.lit(-1)),
        release,
        finish,
    )


def split_turns(turns: DataFrame) -> DataFrame:
    """One row per message, with a ``number``, its ``conversation``, and a ``slot`` that gives its order there."""
    role, text = F.col("role"), F.col("text")

    def with_blocks(pattern: str, messages: Column) -> Column:
        rest = F.btrim(F.regexp_replace(text, pattern, ""), F.lit(WHITESPACE))
        return F.concat(
            F.array_compact(F.array(F.when(rest != "", _text_message(rest)))), messages
        )

    calls = let(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TOOL_CALL_PATTERN)), _parse_tool_call
        ),
        _topological_sort,
    )
    results = F.transform(
        F.regexp_extract_all(text, F.lit(_TOOL_RESULT_PATTERN)), _parse_tool_result
    )
    messages = (
        F.when(
            (role == "assistant") & text.contains("<tool_call>"),
            with_blocks(_TOOL_CALL_PATTERN, calls),
        )
        .when(
            (role == "tool") & text.contains("<tool_result>"),
            with_blocks(_TOOL_RESULT_PATTERN, results),
        )
        .otherwise(F.array(_text_message(text)))
    )
    place = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.xxhash64(role, text).alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    placed = turns.select(
        "conv_id",
        digest("conv_id").alias("conversation"),
        place.alias("place"),
        "role",
        "text",
    )
    cut = placed.select(
        "conv_id",
        "conversation",
        "place",
        F.posexplode(messages).alias("step", "message"),
    )
    number = F.monotonically_increasing_id().alias("number")
    slot = F.struct("place", "step").alias("slot")
    return cut.select(number, "conv_id", "conversation", slot, "message.*")


def _resolve_call_links(uses: DataFrame) -> DataFrame:
    """For each id that a call or result mentions: the ``faults`` of that link, and the call that it ``answers``."""
    slot = F.col("slot")
    is_call = F.col("kind") == "call"
    firsts = uses.groupBy("conversation", "id").agg(
        F.min(F.when(is_call, slot)).alias("call"),
        F.min(F.when(~is_call, slot)).alias("result"),
    )
    named = F.posexplode(F.concat(F.array("id"), F.coalesce("needs", F.array()))).alias(
        "mention", "id"
    )
    mentions = uses.select(*_MESSAGE_KEY, "kind", named)
    joined = salted_join(
        mentions,
        firsts,
        ["conversation", "id"],
        ["number"],
        load=lambda rows: rows.hint("shuffle_hash"),
    )
    call, result = F.col("call"), F.col("result")
    of_need = F.when(call.isNull(), "unknown_dependency").when(
        call["place"] > slot["place"], "later_dependency"
    )
    of_call = F.when(slot != call, "duplicate_call").when(
        result.isNull(), "missing_result"
    )
    of_result = F.when(call.isNull(), "orphan_result").when(
        slot != result, "duplicate_result"
    )
    of_result = of_result.when(slot < call, "early_result")
    error = (
        F.when(F.col("mention") > 0, of_need)
        .when(is_call, of_call)
        .otherwise(of_result)
    )
    faults = F.array_compact(F.array(error))
    answers = F.when(slot == result, call)
    return joined.select(
        *_MESSAGE_KEY, faults.alias("faults"), answers.alias("answers")
    )


def _validate_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """The ``faults`` of each call's arguments."""
    readable = tools.filter(F.try_parse_json("parameters").isNotNull())
    schemas = readable.groupBy("name").agg(F.max("parameters").alias("parameters"))
    unknown = F.when(F.isnull("parameters"), F.array(F.lit("unknown_tool")))
    faults = unknown.otherwise(find_violations(F.col("arguments"), F.col("parameters")))
    return salted_join(calls, schemas, ["name"], ["number"]).select(
        *_MESSAGE_KEY, faults.alias("faults")
    )


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``position`` from 0, ``kind``, canonical ``json``, sorted ``errors``, and
    whether it is a result that ``follows_call``.

    ``tools`` has each tool's ``name`` and its ``parameters``, a JSON schema. Ids hold within one conversation, where
    the first call and the first result with an id own it. The errors are ``malformed_call``, ``malformed_result``,
    ``duplicate_call``, ``duplicate_result``, ``missing_result``, ``orphan_result``, ``early_result`` (given before its
    call), ``unknown_dependency``, ``later_dependency`` (on a call of a later turn), ``dependency_cycle``,
    ``inexact_number``, ``unknown_tool``, and the ``violations`` of the schema.

    A null role or text is written as JSON null. Turns without a ``conv_id`` form one conversation. Turns without a
    number come last, and those with equal numbers go by a hash of role and text. Repeated rows stay repeated. A
    conversation may have any length. Other columns are ignored, and an empty table gives an empty result.
    """
    messages = stage(split_turns(turns))
    kind = F.col("kind")
    links = _resolve_call_links(messages.filter(kind != "text"))
    checks = _validate_arguments(messages.filter(kind == "call"), tools)
    uses = links.unionByName(checks, allowMissingColumns=True).groupBy(*_MESSAGE_KEY)
    faults = F.flatten(F.collect_set("faults"))
    answers = F.get(F.collect_list("answers"), 0)
    judged = uses.agg(faults.alias("faults"), answers.alias("answers"))
    places = judged.unionByName(
        messages.filter(kind == "text").select(_MESSAGE_KEY), allowMissingColumns=True
    )

    # Only places are sorted and counted. The bodies, which are stored once, join them last.
    order = {
        "slot": F.coalesce("answers", "slot"),
        "follows_call": F.isnotnull("answers"),
    }
    counted = with_running_total(
        places.withColumns(order).drop("answers"),
        ["conversation"],
        [*order],
        F.lit(1),
        "position",
    )
    errors = F.sort_array(
        F.array_union("errors", F.coalesce("faults", F.array()))
    ).alias("errors")
    return messages.join(counted, "number").select(
        "conv_id", "position", "kind", "json", errors, "follows_call"
    )


def build_chat_records(messages: DataFrame, max_messages: int = 4096) -> DataFrame:
    """One JSON record per conversation of ``link_tool_calls``, with counts, ``errors`` and whether it is ``valid``.

    A record has at most ``max_messages``. A conversation that reaches as many goes on in further rows, numbered by
    ``part``, and is never cut between a call and its result.
    """
    if max_messages < 2:
        raise ValueError("A record must have room for a call and its result.")
    opener = F.col("position") - F.col("follows_call").cast("int")
    parts = messages.groupBy(
        "conv_id", F.floor(opener / (max_messages - 1)).alias("part")
    )
    in_order = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return parts.agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.bool_and(F.size("errors") == 0).alias("valid"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("errors")))), ","
        ).alias("errors"),
        F.concat(
            F.lit('{"messages":['), F.array_join(in_order, ","), F.lit("]}")
        ).alias("json"),
    )
