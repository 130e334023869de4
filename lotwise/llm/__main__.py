"""Entry point for running corpus jobs with `python -m lotwise.llm`."""

from lotwise.cli import main
from lotwise.llm import jobs

JOBS = (
    jobs.extract_pages,
    jobs.judge_urls,
    jobs.judge_documents,
    jobs.group_near_duplicates,
    jobs.cut_repeated_words,
    jobs.cut_repeated_bytes,
    jobs.mix_documents,
    jobs.pack_documents,
    jobs.shard_documents,
    jobs.search_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, program="lotwise.llm")
