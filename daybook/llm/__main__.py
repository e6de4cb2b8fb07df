"""``python -m daybook.llm NAME``: run one operator on a source directory."""

from daybook.cli import main
from daybook.llm import queries

COMMANDS = {
    command.__name__: command
    for command in (
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.embedding_duplicates,
        queries.substring_removals,
        queries.source_mix,
        queries.shard_assignment,
        queries.document_token_counts,
        queries.bpe_round_trip,
        queries.formatted_chats,
    )
}

if __name__ == "__main__":
    main(known=COMMANDS)
