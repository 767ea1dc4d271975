from concilio.cli import collect_jobs, main
from concilio.llm import queries

if __name__ == "__main__":
    main(known=collect_jobs(queries))
